"""Skew-tolerant DataFrame transformations that never need all rows of a key in one task."""
