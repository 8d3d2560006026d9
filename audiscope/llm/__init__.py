"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (doc_id, text, and for some
source or lang) and returns a DataFrame.  Modules hold one operator each,
together with the report that runs it over a folder of tables.
"""
