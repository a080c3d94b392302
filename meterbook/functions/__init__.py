"""Column expressions for exact money arithmetic, calendar periods and constant lookup arrays."""
