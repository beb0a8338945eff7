"""Data cleaning and survival prediction for a ship's passenger list, whose raw values are all strings."""
