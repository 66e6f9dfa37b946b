"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Nothing else in shelfcast depends on this package.
"""
