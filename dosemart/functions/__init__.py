"""Column expressions for parsing, comparing and cleaning scalar values."""
