"""Preparing text for language-model training: filters, near-duplicate removal, mixing, encoding."""
