"""Iterative graph algorithms over segments, incidents and congested cells."""
