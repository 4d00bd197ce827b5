"""Corpus preparation for language-model training data.

Each module holds one operator over a ``documents`` table (``doc_id, text, lang, source,
n_chars``) or a table of pages; :mod:`fleetbeat.llm.queries` applies them to the tables
of a data folder. Nothing else in the library imports this subpackage.
"""
