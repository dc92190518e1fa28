"""Reusable DataFrame transformations, designed for skewed data where one key may account for a large share of rows."""
