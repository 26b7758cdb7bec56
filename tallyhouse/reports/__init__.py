"""Analytical reports on the data model. Each report takes a SparkSession and a source, and returns a DataFrame.

The source is either a feed archive directory or a ``StoredTables`` instance for reading from a warehouse.
"""
