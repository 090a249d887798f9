"""Preparation of text collections for language-model training: filters,
deduplication, decontamination, tokenised output, packing and sharding."""
