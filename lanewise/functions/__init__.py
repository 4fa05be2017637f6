"""Column expressions. All are native Spark expressions and none depends on the session time zone."""
