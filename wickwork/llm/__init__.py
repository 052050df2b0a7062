"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Either may be null or non-unique: together
they form a composite key, so rows that match on both are the same document and get the same result.
Other columns are passed through or ignored; any with the same name as an output column is overwritten.
"""
