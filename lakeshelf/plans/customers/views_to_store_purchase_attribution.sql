-- Online views in the seven days before each store sale.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), events AS (
    SELECT * EXCLUDE (survivor_rank)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM customer_events)
    WHERE survivor_rank = 1
), s AS (
    SELECT transaction_id, customer_id, product_id, "timestamp" FROM clean
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND "timestamp" IS NOT NULL
), v AS (
    SELECT customer_id, product_id, event_timestamp FROM events
    WHERE lower(trim(event_type)) = 'view' AND customer_id IS NOT NULL
      AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT s.transaction_id, s.customer_id, s.product_id, s."timestamp",
       count(v.event_timestamp) AS matched_views, max(v.event_timestamp) AS last_view_at,
       count(v.event_timestamp) > 0 AS attributed
FROM s LEFT JOIN v ON v.customer_id = s.customer_id AND v.product_id = s.product_id
     AND v.event_timestamp BETWEEN s."timestamp" - INTERVAL 7 DAY AND s."timestamp"
GROUP BY 1, 2, 3, 4
