"""Column expressions for JSON, text and vectors."""
