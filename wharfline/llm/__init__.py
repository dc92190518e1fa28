"""Operators that turn a raw text corpus into training data: filtering, deduplication, scoring, mixing and packing.

Each operator is a DataFrame transformation in its own module; `jobs` applies them to stored tables.
Nothing else in the library depends on this package.
"""
