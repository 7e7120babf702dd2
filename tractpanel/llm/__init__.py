"""Preparation of text corpora for language-model training: filters, deduplication, scores, mixing, search."""
