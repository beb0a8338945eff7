"""Readers and writers for tables, files, databases and image directories."""
