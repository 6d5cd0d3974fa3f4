"""Preparation of text corpora for language-model training: filters, deduplication, scoring, packing and token files."""
