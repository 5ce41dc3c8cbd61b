"""Significance tests, regressions and experiment sizing over the warehouse tables."""
