"""Readers and writers for observations, CSV files and stored tables."""
