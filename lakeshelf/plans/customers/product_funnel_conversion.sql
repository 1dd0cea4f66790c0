-- Viewers, carters and buyers per product.
WITH events AS (
    SELECT * EXCLUDE (survivor_rank)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM customer_events)
    WHERE survivor_rank = 1
), e AS (
    SELECT DISTINCT product_id, lower(trim(event_type)) AS kind, customer_id FROM events
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
      AND lower(trim(event_type)) IN ('view', 'add_to_cart', 'purchase')
), f AS (
    SELECT product_id, count(*) FILTER (WHERE kind = 'view') AS viewers,
           count(*) FILTER (WHERE kind = 'add_to_cart') AS carters,
           count(*) FILTER (WHERE kind = 'purchase') AS buyers
    FROM e GROUP BY 1
)
SELECT *, CASE WHEN viewers > 0 THEN carters / viewers END AS view_to_cart,
          CASE WHEN carters > 0 THEN buyers / carters END AS cart_to_purchase
FROM f
