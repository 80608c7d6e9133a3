"""Operators that prepare a text corpus for training language models.

Input documents have an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- A null ``doc_id`` ranks last when breaking ties. Rows with the same ``doc_id`` but different text
  are distinct documents, ordered by a hash of the text.
- An empty input produces an empty result with the usual schema.
- Extra columns may have any name. On a name collision, the output column replaces the input column.
"""
