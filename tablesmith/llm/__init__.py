"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other columns) and
returns a DataFrame; the functions ending in ``_query`` apply one operator to the stored tables.
Nothing outside this subpackage imports it.
"""
