"""Corpus operations for training data: matching, filtering, mixing, encoding and sharding documents."""
