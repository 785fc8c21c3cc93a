"""Readers and writers for input tables, raw file formats and stored products."""
