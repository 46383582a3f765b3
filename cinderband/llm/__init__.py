"""Text preprocessing for language model training: filtering, deduplication, search and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Null text is treated as empty.
Other columns never affect a result; an added column replaces any existing column of the same name.
"""
