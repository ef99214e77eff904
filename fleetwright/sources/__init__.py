"""Readers for source files and landed tables, and writers for output datasets."""
