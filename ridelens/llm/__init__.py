"""Operators for preparing language-model training data, each a job over a table of texts or vectors."""
