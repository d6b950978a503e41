"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty. Operators that report on documents return ``doc_id`` and their result columns; those that
filter or rewrite documents preserve all other columns, regardless of name. ``plans`` applies them
to a data directory, and this package's README describes each method.
"""
