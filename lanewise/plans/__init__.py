"""Batch jobs: each reads tables, applies operators and writes tables."""
