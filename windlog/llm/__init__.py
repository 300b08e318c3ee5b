"""Preparation of text corpora for model training: near-copies, secrets, languages, quality, mixing, packing."""
