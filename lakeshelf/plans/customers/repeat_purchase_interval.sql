-- Gaps between consecutive purchase days of repeat customers.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), d AS (
    SELECT DISTINCT customer_id, CAST("timestamp" AS DATE) AS sale_date FROM clean
    WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
), g AS (
    SELECT customer_id, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap FROM d
)
SELECT customer_id, count(*) AS purchase_days, quantile_cont(gap, 0.5) AS median_gap_days,
       avg(gap) AS mean_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
