"""Clustering algorithms, and the metrics and projections used to evaluate their results."""
