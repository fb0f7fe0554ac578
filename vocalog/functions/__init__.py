"""Column expressions, and the small per-recording helpers that run inside tasks."""
