"""Preparation of language-model training data: cleaning, deduplication, mixing and packing."""
