"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors.
``queries`` applies every operator to the tables of a folder.
"""
