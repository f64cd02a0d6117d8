"""Operators that prepare text for training language models.

Every operator works on a DataFrame or a text column, has its own module and names its
result column or columns in its docstring. ``queries`` applies each one to the tables of a
folder. Nothing else in the library imports this subpackage.
"""
