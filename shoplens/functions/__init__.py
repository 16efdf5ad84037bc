"""Column expressions shared by the operators (JSON field access, time buckets)."""
