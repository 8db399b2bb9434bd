"""Preparation of text corpora for training language models: filters, deduplication, mixing, sharding."""
