-- Failing rows per inventory expectation.
WITH t AS (SELECT count(*) AS n FROM inventory_snapshots),
twins AS (SELECT coalesce(sum(c), 0) AS f FROM (SELECT count(*) AS c FROM inventory_snapshots
          GROUP BY product_id, warehouse_id, stock_level, reorder_point, supplier_id, last_restock_date, snapshot_date HAVING count(*) > 1)),
r AS (
    SELECT count(*) FILTER (WHERE stock_level IS NULL OR stock_level < 0) AS stock_level_nonnegative,
           count(*) FILTER (WHERE reorder_point IS NULL) AS reorder_point_not_null,
           count(*) FILTER (WHERE warehouse_id IS NULL) AS warehouse_id_not_null,
           count(*) FILTER (WHERE supplier_id IS NULL) AS supplier_id_not_null,
           count(*) FILTER (WHERE last_restock_date IS NULL OR last_restock_date > snapshot_date) AS restock_not_after_snapshot
    FROM inventory_snapshots
), l AS (
    SELECT 'stock_level_nonnegative' AS rule, stock_level_nonnegative AS failed_rows FROM r
    UNION ALL SELECT 'reorder_point_not_null', reorder_point_not_null FROM r
    UNION ALL SELECT 'warehouse_id_not_null', warehouse_id_not_null FROM r
    UNION ALL SELECT 'supplier_id_not_null', supplier_id_not_null FROM r
    UNION ALL SELECT 'restock_not_after_snapshot', restock_not_after_snapshot FROM r
    UNION ALL SELECT 'row_unique', f FROM twins
)
SELECT rule, (SELECT n FROM t) AS total_rows, failed_rows, failed_rows = 0 AS passed FROM l
