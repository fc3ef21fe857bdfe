"""Column expressions and vectorised batch operations that run on executors."""
