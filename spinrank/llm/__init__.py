"""Text corpus preparation for language model training: extract, filter, deduplicate, count, mix.

Document operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented
otherwise:

- Null text is treated as empty, and text is never truncated.
- Each row is a separate document with its own result, even if its id or the row is duplicated.
- Null ids are preserved. When ids determine which duplicate comes first, nulls sort last.
- Other columns pass through unchanged, unless an output column of the same name replaces them.
- Empty input produces an empty result with the usual schema.
"""
