"""Text corpus preparation for training language models.

The operators take DataFrames with `doc_id` and `text`, and handle edge cases as follows unless documented otherwise:

- Null text is treated as empty, invalid UTF-8 bytes are replaced with U+FFFD, and text is never truncated.
- Every input row produces one output row, including duplicates and rows with a null id.
- Other columns are ignored regardless of name, except those that the caller lists in `keep`.
- Empty input produces an empty result with the normal output schema.
"""
