-- Each product's prices with first and last time seen.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), p AS (
    SELECT product_id, price, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
           count(*) AS transactions
    FROM clean WHERE "timestamp" IS NOT NULL AND NOT isnan(price) GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY first_seen, price) AS INTEGER) AS price_order FROM p
