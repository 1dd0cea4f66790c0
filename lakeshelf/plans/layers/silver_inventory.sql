-- Clean inventory: non-negative stock, classified against the reorder point.
SELECT product_id, warehouse_id, stock_level, reorder_point, supplier_id,
       last_restock_date, snapshot_date,
       CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END
           AS inventory_status
FROM inventory_snapshots
WHERE stock_level >= 0
