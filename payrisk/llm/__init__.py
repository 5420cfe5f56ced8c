"""Preparation of text and embedding collections for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames:
scoring, filtering, deduplication, mixing and tokenization. ``jobs`` runs them
over a folder of stored tables.
"""
