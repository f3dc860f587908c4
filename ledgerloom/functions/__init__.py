"""Column expressions for money, strict parsing, text and time."""
