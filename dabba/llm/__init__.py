"""Preparing text corpora for language-model training.

Each module holds one job over a table of documents, pages or vectors:
deduplication of lines, passages and whole documents, quality scoring,
removal of benchmark passages, token counts, URL rules, web archives,
nearest vectors and the mixing of sources.
"""
