"""Preparation of text corpora for training language models.

Every operator takes and returns Spark DataFrames.  Tables are ``documents``
(doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``labels`` (doc_id, quality, toxic); a null text counts as an empty one.
``runs`` holds one function ``(spark, data_dir)`` per published query.
"""
