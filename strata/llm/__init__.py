"""Operators that turn a raw text corpus into training data.

Each module holds one operator, which takes and returns DataFrames, and the
query that applies it to a folder of tables. Columns that an operator adds
replace columns of the same name; names that start with an underscore are used
inside.
"""
