-- Per supplier low-stock pairs in the latest snapshot.
WITH silver AS (
    SELECT *, CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END AS inventory_status
    FROM inventory_snapshots WHERE stock_level >= 0
), r AS (
    SELECT DISTINCT * FROM silver
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_snapshots) AND supplier_id IS NOT NULL
), s AS (
    SELECT supplier_id,
           count(DISTINCT CASE WHEN warehouse_id IS NOT NULL THEN (product_id, warehouse_id) END) AS pairs,
           count(DISTINCT CASE WHEN warehouse_id IS NOT NULL AND inventory_status = 'LOW_STOCK'
                               THEN (product_id, warehouse_id) END) AS low_stock_pairs
    FROM r GROUP BY 1
)
SELECT *, CASE WHEN pairs > 0 THEN low_stock_pairs / pairs END AS low_stock_share FROM s
