"""Preparing text corpora for language-model training: filtering, deduplication, search, mixing and packing."""
