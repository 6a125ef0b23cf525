"""Column expressions built from native Spark functions. All return null on invalid input instead of raising."""
