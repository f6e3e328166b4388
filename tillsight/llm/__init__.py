"""Operators for preparing language-model training data: filtering, deduplication, archives, token counts and packing."""
