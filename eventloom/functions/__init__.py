"""Column expressions shared by the jobs (JSON fields, event times, words)."""
