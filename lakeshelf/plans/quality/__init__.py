"""Data-quality reports: one row per expectation."""
