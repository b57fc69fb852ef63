"""Preparing text for language-model training: fingerprints, duplicates, filters, tokens, packing."""
