"""Preparing text corpora for language-model training, at cluster scale.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own general parameters.  ``queries`` applies the operators to a
folder of tables (``documents``, ``pages``, ``embeddings``).  Nothing else in
the library depends on this subpackage.
"""
