"""Operators for preparing text corpora: deduplication, filtering, mixing, encoding and scoring."""
