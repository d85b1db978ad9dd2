"""Preparation of text corpora for language-model training.

Operators over a ``documents`` table (doc_id, text, lang, source, n_chars) and a ``pages``
table (page_id, url, html): exact and near-duplicate removal, repeated passages, quality
rules, secret scans, main-text extraction, tokenization, language-model scores, sharding
and packing into training sequences.  Each module holds one operator that works on any
DataFrame with the named columns; ``jobs`` applies them to stored tables.

Nothing else in the library imports this subpackage.
"""
