"""Operators that clean, deduplicate and tokenize a text corpus for model training.

Each module holds one operator on a ``documents``-like DataFrame (``doc_id``,
``text`` and any further columns) and, at its end, the query that applies it to
the tables of a folder.  Nothing outside this package depends on it.
"""
