"""Corpus operators for language model training data, and the jobs over them.

Each operator module takes DataFrames and returns DataFrames; ``jobs``
applies every operator to a folder of tables.  Nothing outside this
subpackage imports it.
"""
