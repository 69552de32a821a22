"""Preparation of text corpora and embeddings for language-model training.

Each module is one operator over a DataFrame; `jobs` applies them to a folder
of tables.
"""
