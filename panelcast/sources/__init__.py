"""Readers and writers for input tables, delimited text, run folders and stored tables."""
