"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Its operators take a DataFrame of documents with
``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as empty, and long text is never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows that share a ``doc_id`` are assumed to be exact duplicates.
- Other columns are never read, so their names and null values have no effect.
- Empty input produces empty output.
"""
