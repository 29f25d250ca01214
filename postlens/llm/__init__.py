"""Preparation of training text: duplicates, contamination, filters and tokens.

Nothing outside this package imports it.  The operators take DataFrames and
return DataFrames; ``queries`` binds them to the tables of a data folder.
"""
