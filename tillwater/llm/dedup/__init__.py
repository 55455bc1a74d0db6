"""Corpus deduplication of whole documents, word sequences and byte sequences."""
