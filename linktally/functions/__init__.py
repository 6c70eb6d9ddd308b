"""Column expressions and executor-side array conversions."""
