"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and the small helpers it needs;
``queries`` applies the operators to the tables of a data folder. Nothing else
in the library imports this subpackage.
"""
