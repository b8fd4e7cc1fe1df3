"""Preparing text corpora for language-model training: tokenizing,
deduplicating, filtering, extracting, fingerprinting and packing documents."""
