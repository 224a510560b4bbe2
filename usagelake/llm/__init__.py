"""Preparing training text for language models: cleaning, removing copies,
scoring, mixing and encoding tables of documents."""
