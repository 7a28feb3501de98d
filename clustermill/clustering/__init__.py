"""Clustering algorithms. Each fits multiple parameter settings at once and shares computation across them."""
