"""Operators that turn a raw corpus into training data for language models.

Each operator takes DataFrames, and ``jobs`` applies the operators to the standard tables. Nothing else
in the library depends on this package.
"""
