"""Preparation of text corpora for language-model training, at cluster scale.

Each module is one operator on a table of documents (doc_id, text and any
other columns): fingerprints, near-duplicate joins, repeated passages, line
dedup, quality models and rules, byte-pair encoding, packing, sharding and
language-model scoring.
"""
