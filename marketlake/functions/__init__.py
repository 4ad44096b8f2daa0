"""Column expressions: value checks, rounding, timeframes, the margin model and lot arithmetic."""
