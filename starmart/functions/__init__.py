"""Column expressions: dates, numbers, text and JSON values."""
