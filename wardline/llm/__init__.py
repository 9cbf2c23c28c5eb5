"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents and the query that
applies it to a folder of tables. Nothing else in the library imports this package.
"""
