"""Readers for the event export and its side tables, and storage for results."""
