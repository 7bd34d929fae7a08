"""Column expressions for the domain rules."""
