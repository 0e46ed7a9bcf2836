"""Column expressions: money and percent cleaners, period keys, move buckets."""
