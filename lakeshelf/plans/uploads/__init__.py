"""Store CSV uploads, incremental loads and corrections."""
