-- Revenue and transaction count per (region, category) over clean sales.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank
    FROM pos_transactions
), clean AS (
    SELECT *, quantity * price * (1 - discount) AS validated_revenue
    FROM ranked
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
)
SELECT region, category,
       sum(validated_revenue) AS total_revenue,
       count(transaction_id) AS transaction_count
FROM clean
GROUP BY region, category
