"""Flower species classification from four measurements."""
