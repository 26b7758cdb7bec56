"""Readers for the raw feeds: CSV extracts, landed JSON files, binary assets, and the Parquet archive of all three."""
