"""Preparation of text corpora for training language models.

Every module holds one operator that takes and returns DataFrames, and a
``*_job(spark, data_dir)`` function that applies it to a stored table.
Operators read only the columns they name, so further columns of the input
never clash with those they add.
"""
