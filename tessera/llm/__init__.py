"""Operators that clean, deduplicate, score and encode language-model training text."""
