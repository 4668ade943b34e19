"""Column expressions and shared NumPy helpers that run on executors."""
