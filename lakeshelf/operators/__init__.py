"""Reusable multi-row operators: ordered dedup, gap sessions, sketches."""
