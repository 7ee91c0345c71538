"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and archiving.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and handle edge cases
consistently:

* Rows with a null id are dropped, since the output could not reference them.
* Rows with the same id are treated as one document. If their texts differ, the lexicographically greatest is used.
* Null text is treated as an empty string, unless an operator documents otherwise.
* Each text is processed in full. Task memory scales with the longest text, not with the size of the input.
* Other columns are never read, regardless of their names, and the filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
