"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents: who wrote what in
which language, which texts are poor, toxic, repeated or leaked from a
benchmark, how sources are mixed, and where each row is stored.
"""
