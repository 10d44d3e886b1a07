"""Readers for the warehouse's inputs: its own Parquet tables and the
lenders' inbox of delivered files."""
