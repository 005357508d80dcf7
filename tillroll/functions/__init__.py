"""Column expressions for parsing, money, dates, categories, segments and seeded random values."""
