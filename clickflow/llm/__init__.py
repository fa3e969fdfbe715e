"""Preparation of training data for language models: filtering, deduplication, formatting and packing."""
