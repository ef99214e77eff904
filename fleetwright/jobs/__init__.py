"""Batch jobs: each reads stored inputs, runs operators and models, and writes its results."""
