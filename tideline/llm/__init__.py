"""Preparation of text corpora for language-model training: cleaning, deduplication, tokens and packing.

Nothing outside this subpackage imports it.
"""
