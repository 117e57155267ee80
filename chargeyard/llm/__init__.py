"""Operators that turn a table of documents into training data for a language model.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting operators
return only their result columns; operators that filter or rewrite documents preserve all input
columns, regardless of name. Empty input produces empty output. Nothing else in the library imports
this package.
"""
