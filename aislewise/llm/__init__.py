"""Operators that turn a table of raw documents into training data for language models.

Operators read ``doc_id`` and ``text``, plus any additional columns they document. Each row is one document, and ids
may be null or duplicated. Other columns are ignored regardless of name. Nothing outside this package depends on it.
"""
