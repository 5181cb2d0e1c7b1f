"""Column expressions for text parsing, calendar fields and money arithmetic."""
