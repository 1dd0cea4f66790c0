-- Per warehouse and snapshot stock summary.
WITH silver AS (
    SELECT *, CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END AS inventory_status
    FROM inventory_snapshots WHERE stock_level >= 0
), r AS (SELECT DISTINCT * FROM silver WHERE warehouse_id IS NOT NULL)
SELECT warehouse_id, snapshot_date, count(DISTINCT product_id) AS products, sum(stock_level) AS units,
       count(DISTINCT CASE WHEN inventory_status = 'LOW_STOCK' THEN product_id END) AS low_stock_products,
       avg(datediff('day', last_restock_date, snapshot_date)) AS avg_restock_age_days
FROM r GROUP BY 1, 2
