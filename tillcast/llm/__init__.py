"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory for details.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and texts are never truncated on read.
- Empty input produces an empty result with the usual schema.
- An output column overwrites an input column of the same name. Other column names do not affect the result.
"""
