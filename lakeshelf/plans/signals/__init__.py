"""External signals and their relation to sales."""
