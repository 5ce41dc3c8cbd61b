"""Warehouse models that build sessions, orders, products, users and cohorts from nested events."""
