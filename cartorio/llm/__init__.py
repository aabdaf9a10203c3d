"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each input row produces one output row, and empty input produces an empty result.
- Other columns pass through unchanged, except that an output column replaces an input column of the same name.
- Words are delimited by spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
"""
