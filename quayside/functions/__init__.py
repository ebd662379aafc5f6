"""Column expressions shared by the mappings and reports (all built-in Spark functions)."""
