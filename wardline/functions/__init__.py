"""Column expressions: dates and ages, text comparisons and column encryption."""
