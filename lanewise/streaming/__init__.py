"""Structured Streaming jobs, and the replay that backfills them from the archives."""
