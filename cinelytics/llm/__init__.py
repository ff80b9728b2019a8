"""Preparing a text corpus for training language models: cleaning, deduplication and tokens."""
