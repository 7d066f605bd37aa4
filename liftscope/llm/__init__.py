"""Operators that turn a raw text corpus into training data for language models.

Documents are stored in DataFrames with ``doc_id`` and ``text`` columns. Each operator selects only the
columns it needs, so extra input columns never collide with its own. Filters preserve the input schema.
"""
