"""Utilities for distributing ordered computations, range joins and graph algorithms across the cluster."""
