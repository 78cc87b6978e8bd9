"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, all operators follow these
conventions:

- Null text is treated as an empty string. Texts are read in full; task memory grows only with the longest single text.
- IDs may be null or duplicated. Operators that annotate a DataFrame return each input row once, including duplicates.
- Empty input produces an empty result with the usual schema.
- Other columns pass through regardless of name, except that a result column replaces an input column of the same name.
"""
