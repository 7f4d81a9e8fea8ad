"""Preparation of text corpora for training language models: deduplication, similarity joins,
language identification, personal data, tokenisation, packing, archives, search and sharding."""
