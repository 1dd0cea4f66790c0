-- One summary row per known customer.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), k AS (SELECT * FROM clean WHERE customer_id IS NOT NULL),
summary AS (
    SELECT customer_id, min("timestamp") AS first_purchase, max("timestamp") AS last_purchase,
           count(*) AS transactions, sum(quantity) AS units, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue,
           count(DISTINCT store_id) AS stores
    FROM k GROUP BY 1
), c AS (
    SELECT customer_id, lower(trim(nfc_normalize(category))) AS category, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS spend
    FROM k WHERE category IS NOT NULL GROUP BY 1, 2
), fav AS (
    SELECT customer_id, category AS favourite_category FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, category) AS r FROM c)
    WHERE r = 1
)
SELECT s.*, f.favourite_category FROM summary s LEFT JOIN fav f USING (customer_id)
