"""Operators for preparing language-model training data.

Each module holds one operator: a function over DataFrames that can be used on
any table with the named columns.  ``queries`` applies them to a folder of
tables.
"""
