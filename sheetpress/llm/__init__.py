"""Prepare a text corpus for training language models.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. They read no
other columns unless documented. An output column replaces a passthrough column of the same name.
"""
