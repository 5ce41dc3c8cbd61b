"""Batch jobs that compose operators and control which tables are written, and in what order."""
