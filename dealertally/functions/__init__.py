"""Column expressions for codes, money, period labels, times and HTML."""
