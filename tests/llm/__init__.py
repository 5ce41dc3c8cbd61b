"""Tests for the corpus operators. All texts, credentials and vectors are synthetic."""
