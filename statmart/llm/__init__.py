"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing and search.

Nothing else in the library depends on this subpackage. Its operators share three rules:

- Null text is treated as an empty string, and every text is processed in full.
- An operator that adds columns returns one row per input row, including duplicates. It preserves existing
  columns, except that an added column overwrites one with the same name.
- An operator that returns a new table reads only the specified input columns.
"""
