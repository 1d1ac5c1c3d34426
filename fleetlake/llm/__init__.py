"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` applies the
operators to the landed tables.  Operators read only the columns named in
their arguments and return only columns of their own, so other columns of the
input never clash with theirs.
"""
