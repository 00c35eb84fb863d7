"""Preparation of language-model training text: scanning, cleaning, deduplicating, mixing and encoding."""
