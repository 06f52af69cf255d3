"""Preparing text corpora for language-model training: filtering, matching, mixing, packing and formatting."""
