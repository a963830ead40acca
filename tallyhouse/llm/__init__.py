"""Operators that turn web pages, documents and embeddings into training data for language models.

Nothing else in the library depends on this package. See its README for how each operator scales.
"""
