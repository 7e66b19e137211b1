"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents or web pages. The
operations take DataFrames and return DataFrames; ``jobs`` applies them to
the ``documents``, ``pages`` and ``benchmark`` tables of a data folder.
"""
