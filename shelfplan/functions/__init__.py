"""Column expressions: text cleaning, number parsing, dates, hashes."""
