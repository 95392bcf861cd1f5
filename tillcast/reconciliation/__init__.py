"""Hierarchical forecast reconciliation, which makes every aggregate equal the sum of its leaves."""
