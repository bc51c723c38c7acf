"""Operators for preparing language-model training data as Spark jobs.

Each module holds one operator with a general interface (any DataFrame with a
key and a text, vector or URL column); ``jobs`` applies them to the corpus tables.
"""
