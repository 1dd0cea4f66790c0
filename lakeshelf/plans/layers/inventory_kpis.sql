-- Clean inventory rows per stock status.
SELECT CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END
           AS inventory_status,
       count(*) AS "count"
FROM inventory_snapshots
WHERE stock_level >= 0
GROUP BY 1
