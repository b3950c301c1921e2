"""Column expressions for time, text and hashing."""
