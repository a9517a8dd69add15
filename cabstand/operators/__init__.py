"""Reusable DataFrame transformations: cleaning, filtering, and skew-resistant ranking and joins."""
