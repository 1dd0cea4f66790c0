-- Low-stock pairs with sales velocity and stock cover.
WITH silver AS (
    SELECT *, CASE WHEN stock_level < reorder_point THEN 'LOW_STOCK' ELSE 'SUFFICIENT' END AS inventory_status
    FROM inventory_snapshots WHERE stock_level >= 0
), snap AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY stock_level ASC NULLS LAST, reorder_point ASC NULLS LAST, supplier_id ASC NULLS LAST, last_restock_date ASC NULLS LAST) AS k
        FROM silver WHERE warehouse_id IS NOT NULL)
    WHERE k = 1
), cur AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC) AS k FROM snap)
    WHERE k = 1
), clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), d AS (
    SELECT product_id, quantity, CAST("timestamp" AS DATE) AS sale_date FROM clean WHERE "timestamp" IS NOT NULL
), v AS (
    SELECT product_id, sum(quantity) / 28 AS daily FROM d
    WHERE sale_date > (SELECT max(sale_date) FROM d) - 28 AND sale_date <= (SELECT max(sale_date) FROM d)
    GROUP BY 1
)
SELECT c.product_id, c.warehouse_id, c.stock_level, c.reorder_point, c.supplier_id,
       coalesce(v.daily, 0.0) AS daily_units,
       CASE WHEN coalesce(v.daily, 0.0) <> 0 THEN c.stock_level / v.daily END AS days_of_cover
FROM cur c LEFT JOIN v USING (product_id) WHERE c.inventory_status = 'LOW_STOCK'
