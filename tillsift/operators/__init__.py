"""Reusable DataFrame operators parameterized by columns and rules."""
