"""Operators for preparing text corpora: cleaning, deduplication, tokenization, packing, sharding and vector search."""
