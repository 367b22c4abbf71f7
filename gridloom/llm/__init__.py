"""Preparation of text corpora for language-model training.

Every module holds one operator on DataFrames and, at its end, the job that
applies it to the tables under a root folder.  The operators take any table
with an id and a text column; jobs read ``documents``, ``labels``,
``benchmark``, ``embeddings`` or ``pages``.
"""
