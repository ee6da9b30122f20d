"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and the job that applies it to the tables of one folder.
Nothing else in the library imports this subpackage.
"""
