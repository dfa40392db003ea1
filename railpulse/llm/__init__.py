"""Corpus preparation for training language models: cleaning, deduplication, search and packing."""
