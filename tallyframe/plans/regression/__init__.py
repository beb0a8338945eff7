"""Linear regression on labelled feature vectors."""
