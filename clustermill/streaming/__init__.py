"""Structured Streaming jobs that incrementally update the matrix, its profile, models and scores."""
