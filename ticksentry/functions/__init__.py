"""Column expressions for exact arithmetic, timestamps, field parsing and file names."""
