"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and the job that applies it to the ``documents`` or ``pages``
table of a data folder. Nothing else in the library imports this package.
"""
