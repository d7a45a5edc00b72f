"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to stored tables.  ``steps``, ``components`` and ``shards`` hold what
several operators share.
"""
