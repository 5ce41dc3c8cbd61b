"""Descriptive reports over the warehouse tables."""
