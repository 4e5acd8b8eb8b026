"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to a folder of tables. Nothing else in the library imports
this package.
"""
