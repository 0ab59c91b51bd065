"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames, with a query function of
``(spark, folder)`` that applies it to the corpus tables of a folder.
Nothing else in the library imports this subpackage.
"""
