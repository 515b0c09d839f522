"""Operators for preparing text corpora: scans, language, quality, de-duplication, tokens.

Every operator takes a DataFrame of documents (``doc_id, text`` and, where
it says so, ``lang`` or ``source``), reads only the columns it names, and
returns one row per document.  Other columns, whatever their names, are ignored.
"""
