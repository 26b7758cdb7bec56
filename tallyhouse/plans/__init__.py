"""The data model as pure DataFrame transformations. Nothing here reads or writes a table.

Functions with a ``by`` argument process each group of those columns independently, so a single
plan can build the tables for many extracts or days at once.
"""
