"""Preparing text, vectors and web pages for training language models.

Each module holds one operator and the query that applies it to its table.
Operators take DataFrames and read only the columns they are told about, so
other columns of an input, whatever their names, pass by untouched.
"""
