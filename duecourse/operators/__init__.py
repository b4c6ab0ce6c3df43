"""Generic DataFrame transformations with no marketplace-specific logic.

All of them are designed for skewed data, where one key may account for a large share of the rows.
"""
