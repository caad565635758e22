"""Text corpus preparation for language-model training: filtering, deduplication, search, packing.

Operators take documents as a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and a null ``doc_id`` as a distinct id that sorts first.
- Texts are processed whole, so task memory scales with the longest text, not the table size.
- Other columns are never read, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
