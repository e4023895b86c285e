"""Preparation of training text: language, toxicity, duplicates, leaks,
personal data, page text, mixing, token counts, exact vector search, periodic
runs, manifests and exact set joins.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of an archive folder.
"""
