"""Operators that prepare text collections for training language models.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` runs each
of them on the tables of a folder.
"""
