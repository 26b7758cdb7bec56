"""Column expressions shared by all layers, implemented using only built-in Spark functions."""
