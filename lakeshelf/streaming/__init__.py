"""Structured Streaming jobs over the event and sales feeds."""
