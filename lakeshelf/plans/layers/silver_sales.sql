-- Clean sales: first row per transaction_id (null ids are one id) by the
-- other columns ascending, nulls last; then quantity > 0 and price > 0.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank
    FROM pos_transactions
)
SELECT transaction_id, store_id, customer_id, product_id, category, quantity, price, discount, revenue, payment_type, region, "timestamp", received_at,
       quantity * price * (1 - discount) AS validated_revenue
FROM ranked
WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
