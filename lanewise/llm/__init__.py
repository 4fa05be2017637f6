"""Operators that prepare a text corpus for training: filtering, deduplication, redaction, packing and archiving."""
