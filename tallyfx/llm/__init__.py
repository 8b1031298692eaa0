"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator processes the full text, treats null text as
empty, and documents how it handles null ids, duplicate rows and empty tables.
"""
