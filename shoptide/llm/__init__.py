"""Operators that prepare a text corpus for training language models.

All operators take documents with ``doc_id`` and ``text`` columns, process the full text, and
follow these conventions:

- Null text is treated as an empty string.
- Every input row produces one output row, even if it is a duplicate or its ``doc_id`` is null.
  Operators whose results depend on other rows document how such rows are counted.
- Other columns pass through, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""
