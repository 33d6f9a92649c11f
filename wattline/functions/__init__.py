"""Column expressions composed from built-in Spark functions, all independent of the session time zone."""
