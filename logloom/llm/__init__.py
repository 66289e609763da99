"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors;
``queries`` applies them to the tables of a data folder.  Nothing outside this
subpackage imports it.
"""
