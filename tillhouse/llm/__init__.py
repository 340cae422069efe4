"""Prepare a text corpus for language-model training: filter, deduplicate, score, tokenize, pack.

The operators take *documents*, a DataFrame with ``doc_id`` and ``text``, and share these rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` are dropped, since results could not reference them.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Other columns are ignored, regardless of their names and values.
- Empty input produces an empty result with the usual schema.
"""
