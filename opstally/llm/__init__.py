"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators handle edge cases as follows:

- Rows with a null ``doc_id`` cannot be referenced and are ignored.
- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of length.
- A null ``lang`` or ``source`` is treated as a separate language or source.
- Extra columns are never read, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
