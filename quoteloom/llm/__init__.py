"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string, and text is never truncated for performance.
- Every input row produces its own result, including duplicate rows and rows with null or duplicate
  ids. When selecting the smallest id, nulls sort last.
- Extra columns are ignored or passed through. Any that share an output column's name are replaced.
- Empty input produces an empty result with the usual schema.
"""
