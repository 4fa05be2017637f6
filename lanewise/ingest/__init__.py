"""Decode landed payloads and load them into the archive tables."""
