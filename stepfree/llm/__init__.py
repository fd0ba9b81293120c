"""Operators that prepare text for training language models. Nothing else in the library depends on them.

They take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD. Texts are never truncated.
- Other columns pass through, unless an output column with the same name overwrites them.
- Rows with the same id and text are treated as one document, and each gets that document's result.
- Where order matters, documents are sorted by id with nulls last, and ties are broken by a hash of the text.
- Empty input produces an empty result with the usual schema.
"""
