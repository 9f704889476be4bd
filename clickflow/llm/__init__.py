"""Preparing text corpora for language-model training.

Deduplication, filtering, extraction, mixing and tokenisation of document
tables.  Every operator takes a DataFrame and returns one; ``jobs`` applies
each of them to stored tables.  Nothing outside this package imports it.
"""
