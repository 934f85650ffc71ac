"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` binds them to
the named tables.
"""
