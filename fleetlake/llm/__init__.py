"""Preparing text corpora for language-model training.

Each module holds one operator, DataFrame in and DataFrame out: quality
scoring, near-duplicate groups, repeated-passage removal, benchmark
decontamination, sequence packing, document fingerprints, sharding, URL
filtering, licence scanning, main-text extraction, periodic runs of words,
mixing of sources and conversation repair. ``jobs`` applies them to stored
tables (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
