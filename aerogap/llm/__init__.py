"""Operators that turn a table of documents into language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
``documents`` and ``embeddings`` tables of a folder. Nothing outside this
subpackage depends on it.
"""
