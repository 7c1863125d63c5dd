"""Column expressions for parsing raw values and deriving racing attributes."""
