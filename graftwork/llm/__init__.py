"""Prepare a text corpus for training: filter, deduplicate, scan, tokenize and pack it.

Documents are DataFrames with a ``doc_id`` and a ``text`` column. Every operator processes the full
text, treats null text as empty, and returns no rows for empty input. Output columns overwrite
input columns of the same name; other columns pass through unchanged.

Nothing else in graftwork depends on this package.
"""
