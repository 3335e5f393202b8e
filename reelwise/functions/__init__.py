"""Column expressions for parsing, formatting, dates and rounding, and their NumPy counterparts."""
