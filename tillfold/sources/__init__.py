"""Readers for the chain's Parquet tables, folders of CSV exports and uploaded files."""
