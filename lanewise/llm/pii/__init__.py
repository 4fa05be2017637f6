"""PII detection and redaction using exact patterns, plus a character-level tagger for PII that patterns cannot match."""
