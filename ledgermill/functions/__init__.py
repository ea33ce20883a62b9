"""Column expressions for statement text, money, dates and descriptions."""
