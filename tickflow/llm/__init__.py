"""Operators that prepare text corpora for training language models: language and quality models,
de-duplication, personal-data and secret scans, tokenizing, packing and exact vector search."""
