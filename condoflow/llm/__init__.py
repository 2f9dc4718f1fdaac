"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""
