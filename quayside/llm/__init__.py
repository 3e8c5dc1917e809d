"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and keyword arguments that name its id and text columns. Extra columns never
affect an operator, regardless of name; one that collides with an output column is overwritten. Empty input
produces an empty result. Nothing else in the library depends on this package.
"""
