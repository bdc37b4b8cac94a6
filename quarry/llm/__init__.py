"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of input tables.
"""
