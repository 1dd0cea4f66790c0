-- Versions of reorder point and status per pair.
WITH silver AS (
    SELECT *, CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END AS inventory_status
    FROM inventory_snapshots WHERE stock_level >= 0
), snap AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY stock_level ASC NULLS LAST, reorder_point ASC NULLS LAST, supplier_id ASC NULLS LAST, last_restock_date ASC NULLS LAST) AS k
        FROM silver WHERE warehouse_id IS NOT NULL)
    WHERE k = 1
), c AS (
    SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
                     OR lag(reorder_point) OVER w IS DISTINCT FROM reorder_point
                     OR lag(inventory_status) OVER w IS DISTINCT FROM inventory_status THEN 1 ELSE 0 END AS brk
    FROM snap WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date)
), v AS (
    SELECT *, sum(brk) OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM c
), g AS (
    SELECT product_id, warehouse_id, version, min(snapshot_date) AS valid_from,
           any_value(reorder_point) AS reorder_point, any_value(inventory_status) AS inventory_status,
           count(*) AS snapshots
    FROM v GROUP BY 1, 2, 3
)
SELECT product_id, warehouse_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id, warehouse_id ORDER BY valid_from) AS valid_to,
       reorder_point, inventory_status, snapshots,
       lead(valid_from) OVER (PARTITION BY product_id, warehouse_id ORDER BY valid_from) IS NULL AS is_current
FROM g
