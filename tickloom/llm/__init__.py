"""Operators that turn web pages, documents and chat logs into training data for language models.

Nothing else in the library depends on this package. All operators treat null text as an empty
string, accept empty DataFrames, and ignore or pass through any extra columns, regardless of their
names.
"""
