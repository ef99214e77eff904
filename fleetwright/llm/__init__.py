"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators share a few conventions:

- Column names are configurable and default to ``doc_id`` and ``text``.
- Output columns overwrite input columns of the same name. No other name collisions can occur.
- Empty input produces an empty DataFrame with the usual output schema.
- Intermediate results are written to the session's shared checkpoint directory, and all randomness
  is derived by hashing the data, so recomputation after executor loss gives the same results.
"""
