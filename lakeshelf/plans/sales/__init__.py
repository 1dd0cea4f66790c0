"""Sales reports over the clean sales table."""
