"""Operators for preparing language-model training text with Spark.

Each module holds one operator on DataFrames and the job that applies it to
the corpus tables (``documents``, ``benchmark``, ``labels``,
``conversations``). Nothing outside this subpackage imports it.
"""
