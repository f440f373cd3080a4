"""Preparation of text corpora for language-model training: dedup, privacy, quality, sharding, tokens."""
