"""Structured Streaming jobs that incrementally update tables as export files arrive."""
