"""Clustering of wines by their laboratory measurements."""
