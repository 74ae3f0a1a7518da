"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with `doc_id` and `text` columns and follow these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, regardless of length.
- Each row is evaluated on its own text, even if its id is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that pass them through overwrite any that share
  a name with an output column and leave the rest unchanged.
"""
