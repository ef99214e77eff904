"""Reusable DataFrame transformations that scale to very large or skewed tables."""
