"""Corpus operators for language-model training data: cleaning, de-duplication, search and packing."""
