WITH kept AS (
    SELECT product_id, warehouse_id, changed_at::DATE AS day,
           arg_min(stock_after, (epoch_us(changed_at::TIMESTAMP) * -1, stock_after)) AS stock
    FROM stock_changes
    WHERE warehouse_id IS NOT NULL AND changed_at IS NOT NULL AND stock_after >= 0
    GROUP BY ALL
), calendar AS (
    SELECT product_id, warehouse_id,
           unnest(generate_series(min(day), (SELECT max(day) FROM kept), INTERVAL 1 DAY))::DATE AS day
    FROM kept GROUP BY product_id, warehouse_id
), daily AS (
    SELECT c.product_id, c.warehouse_id, c.day, k.stock
    FROM calendar c ASOF JOIN kept k ON c.product_id = k.product_id
     AND c.warehouse_id = k.warehouse_id AND c.day >= k.day
), survivors AS (
    SELECT * FROM pos_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY store_id NULLS LAST,
        customer_id NULLS LAST, product_id NULLS LAST, category NULLS LAST, quantity NULLS LAST,
        price NULLS LAST, discount NULLS LAST, revenue NULLS LAST, payment_type NULLS LAST,
        region NULLS LAST, "timestamp" NULLS LAST, received_at NULLS LAST) = 1
), sold AS (
    SELECT product_id, "timestamp"::DATE AS day, sum(quantity) AS units,
           sum(quantity * price * (1 - discount))
               FILTER (NOT isnan(quantity * price * (1 - discount))) AS revenue
    FROM survivors WHERE quantity > 0 AND price > 0 GROUP BY ALL
)
SELECT d.product_id, d.warehouse_id, count(*) AS observed_days,
       count(*) FILTER (d.stock = 0) AS stockout_days,
       coalesce(sum(s.units) FILTER (d.stock = 0), 0)::BIGINT AS units_sold,
       coalesce(sum(s.revenue) FILTER (d.stock = 0), 0) AS revenue
FROM daily d LEFT JOIN sold s ON s.product_id = d.product_id AND s.day = d.day
GROUP BY ALL
