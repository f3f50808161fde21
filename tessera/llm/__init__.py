"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and, at its end, the job that applies the
operator to a table of a dataset folder.
"""
