-- Snapshot rows with stock of 0 or more.
SELECT * FROM inventory_snapshots WHERE stock_level >= 0
