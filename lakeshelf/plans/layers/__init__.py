"""Bronze, silver, gold and mart layers and the full refresh."""
