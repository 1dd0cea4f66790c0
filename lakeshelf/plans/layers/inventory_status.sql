-- Snapshot rows classified against the reorder point.
SELECT *, CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END AS inventory_status
FROM inventory_snapshots
