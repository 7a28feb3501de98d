"""Clustering quality metrics. Each metric scores multiple runs at once and treats noise as a single cluster."""
