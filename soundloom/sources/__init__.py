"""Readers and writers for input tables, CSV files and versioned output directories."""
