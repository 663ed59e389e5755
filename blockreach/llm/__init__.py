"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A document's key is its id and text together, so ids may be null or non-unique. Rows with the
  same id and text count as one document, and each receives that document's result.
- Other columns never affect the result. Added columns overwrite existing columns of the same
  name, and filters return exactly the input columns.
- Empty input produces an empty result with the usual schema.
- Results do not depend on row order or partitioning.
"""
