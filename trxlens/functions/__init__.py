"""Column expressions for raw transaction text."""
