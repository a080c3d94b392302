"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Unless noted otherwise, operators take DataFrames of documents with ``doc_id`` and ``text`` columns.
"""
