"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames with a ``doc_id`` and a ``text``
column (or embeddings, or conversations); ``queries`` applies them to whole
tables.  Nothing else in the library imports this package.
"""
