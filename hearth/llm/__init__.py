"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; what runs in Python works on Arrow
batches inside tasks.  Intermediate tables go to the shared folder named by
``spark.checkpoint.dir``.
"""
