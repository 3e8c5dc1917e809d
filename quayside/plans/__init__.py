"""Dataset definitions and the DataFrame plans derived from them. Nothing in this package modifies a table."""
