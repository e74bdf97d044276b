"""Operators for preparing language-model training data: texts, token ids, urls and embeddings.

Every operator takes DataFrames and column names and returns DataFrames.
The ``*_query`` functions apply them to a folder of tables.
"""
