"""Prepare text for training language models: extract, filter, deduplicate, scan, mix and tokenize.

Operators take a DataFrame of documents with `doc_id` and `text`; some also need `lang` and `source`. They read only
the columns they reference, so other columns can have any name. See README.md in this directory for usage.
"""
