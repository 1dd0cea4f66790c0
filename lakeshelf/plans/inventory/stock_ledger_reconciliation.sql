WITH reported AS (
    SELECT product_id, warehouse_id, snapshot_date, stock_level AS reported_stock
    FROM inventory_snapshots
    WHERE stock_level >= 0 AND warehouse_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date
        ORDER BY stock_level, reorder_point NULLS LAST, supplier_id NULLS LAST,
                 last_restock_date NULLS LAST) = 1
), changes AS (
    SELECT product_id, warehouse_id, changed_at, min(stock_after) AS stock
    FROM stock_changes
    WHERE warehouse_id IS NOT NULL AND changed_at IS NOT NULL AND stock_after >= 0
    GROUP BY ALL
), ledger AS (
    SELECT c.product_id, c.warehouse_id, d.snapshot_date, arg_max(c.stock, c.changed_at) AS ledger_stock
    FROM changes c JOIN (SELECT DISTINCT snapshot_date FROM inventory_snapshots) d
      ON c.changed_at < d.snapshot_date + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT coalesce(r.product_id, l.product_id) AS product_id,
       coalesce(r.warehouse_id, l.warehouse_id) AS warehouse_id,
       coalesce(r.snapshot_date, l.snapshot_date) AS snapshot_date,
       reported_stock, ledger_stock, reported_stock::BIGINT - ledger_stock AS difference
FROM reported r FULL JOIN ledger l
  ON r.product_id IS NOT DISTINCT FROM l.product_id AND r.warehouse_id = l.warehouse_id
 AND r.snapshot_date = l.snapshot_date
