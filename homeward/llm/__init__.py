"""Text preprocessing for LLM training: filtering, deduplication, tokenization, packing and archives.

Operators take a DataFrame with an integer ``doc_id`` and a text column. Annotation operators return only ``doc_id``
and their output columns, while filters preserve the input schema, so extra input columns cannot cause name
collisions. Null text is treated as empty. Text is never truncated.

Nothing else in the library depends on this subpackage.
"""
