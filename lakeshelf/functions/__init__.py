"""Column-level building blocks: measures, statuses and label normalization."""
