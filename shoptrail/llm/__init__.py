"""Prepare text for language model training: extract, filter, deduplicate, mix and tokenize.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Those that return documents
pass all other columns through, regardless of name; the rest ignore them. Each text is processed
in full, so task memory scales with the length of the longest text.
"""
