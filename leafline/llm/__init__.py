"""Preparing text corpora for training language models.

Each module holds one operation over a table of documents (``doc_id, text``):
quality rules, near-duplicate and repeated-passage detection, benchmark
decontamination, secret and licence scans, token counts, sequence packing,
sharding and a compressed token store.
"""
