"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. Its operators share these conventions:

- A document is a row with an integer ``doc_id`` and a ``text``. Other columns are ignored regardless of name;
  functions that filter documents pass them through unchanged.
- Null text is treated as an empty string, and every text is processed in full. A task needs enough memory for its
  longest text: up to about 100 bytes per character.
- An id identifies one document. Rows with the same id, including null, share any decision keyed on that id.
- Empty input produces an empty result with the usual schema.
"""
