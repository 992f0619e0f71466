"""Preparing text corpora for language-model training: tokens, filters, duplicates, search."""
