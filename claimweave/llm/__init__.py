"""Operators for preparing language-model training data.

Each module holds one operator that takes DataFrames, beside the small
function that applies it to the tables of a data folder.  Nothing else in the
library imports this package.
"""
