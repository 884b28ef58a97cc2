"""Preparing text and embedding corpora for language-model training."""
