"""Preparing training text: filtering, de-duplication, mixing, tokenizing and sharding of documents.

Each module holds one operator that takes a DataFrame of documents. Only ``id_col`` and ``text_col``
(and the columns an operator names) are read, so other columns may have any name.
"""
