"""Operators for preparing language-model training data: filters, near duplicates, search, tokens and models."""
