"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: sharding, packing,
language-model scoring, host quality rules, fingerprints, language labels,
toxicity scores, source mixing, near-duplicate joins, repeated-passage removal,
SentencePiece coding, conversation repair and phrase mining. ``jobs`` applies them to the tables of a folder.
"""
