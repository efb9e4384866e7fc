"""Operators that turn a crawled corpus into language-model training data.

Each module holds one operator with a general interface over DataFrames, and the job that applies
it to a folder of tables.
"""
