-- Rows the sales cleaning drops, with the reason.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank
    FROM pos_transactions
)
SELECT transaction_id, store_id, customer_id, product_id, category, quantity, price, discount, revenue, payment_type, region, "timestamp", received_at,
       CASE WHEN survivor_rank > 1 THEN 'duplicate'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            ELSE 'bad_price' END AS reason
FROM ranked
WHERE survivor_rank > 1
   OR NOT (coalesce(quantity > 0, false) AND coalesce(price > 0, false))
