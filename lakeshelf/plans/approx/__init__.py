"""Approximate one-pass reports: distinct counts, quantiles, heavy hitters."""
