"""Stock reports over the monthly inventory snapshots."""
