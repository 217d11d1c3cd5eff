"""Operators that turn raw web text into training data for language models.

Each module holds one operator with a general interface (DataFrames in and
out, parameters with defaults) and a ``*_job`` function that applies it to a
folder of landed tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html).
"""
