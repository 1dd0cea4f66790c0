-- Status moves between consecutive snapshots.
WITH silver AS (
    SELECT *, CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END AS inventory_status
    FROM inventory_snapshots WHERE stock_level >= 0
), snap AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY stock_level ASC NULLS LAST, reorder_point ASC NULLS LAST, supplier_id ASC NULLS LAST, last_restock_date ASC NULLS LAST) AS k
        FROM silver WHERE warehouse_id IS NOT NULL)
    WHERE k = 1
), m AS (
    SELECT snapshot_date, lag(inventory_status) OVER w AS from_status, inventory_status AS to_status,
           lag(snapshot_date) OVER w AS prev
    FROM snap WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date)
)
SELECT snapshot_date, from_status, to_status, count(*) AS pairs FROM m
WHERE prev IS NOT NULL GROUP BY 1, 2, 3
