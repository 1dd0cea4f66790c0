"""Reports over the receipts of self-checkout tills."""
