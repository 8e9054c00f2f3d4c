"""Readers and parsers: Parquet tables, delimited text, flight CSV files and GraphML."""
