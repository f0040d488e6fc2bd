"""Jobs that turn crawled documents into language-model training data.

Each module holds one operator on DataFrames.  ``queries`` applies them to a
folder of input tables.  Nothing outside this sub-package imports it.
"""
