-- Share of cart visits without a purchase per day.
WITH events AS (
    SELECT * EXCLUDE (survivor_rank)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM customer_events)
    WHERE survivor_rank = 1
), e AS (
    SELECT customer_id, product_id, lower(trim(event_type)) AS kind, event_timestamp,
           epoch_us(event_timestamp) AS t
    FROM events WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
), g AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800000000 THEN 1 ELSE 0 END AS brk
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY t)
), s AS (
    SELECT *, CAST(sum(brk) OVER (PARTITION BY customer_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number
    FROM g
), sessions AS (
    SELECT customer_id, session_number, min(event_timestamp) AS session_start,
           max(event_timestamp) AS session_end, count(*) AS events,
           count(DISTINCT CASE WHEN kind = 'view' THEN product_id END) AS products_viewed,
           coalesce(bool_or(kind = 'add_to_cart'), false) AS has_cart,
           coalesce(bool_or(kind = 'purchase'), false) AS has_purchase
    FROM s GROUP BY 1, 2
)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE has_cart) AS cart_sessions,
       count(*) FILTER (WHERE has_cart AND has_purchase) AS purchase_sessions,
       CASE WHEN count(*) FILTER (WHERE has_cart) > 0
            THEN 1.0 - (count(*) FILTER (WHERE has_cart AND has_purchase)) / (count(*) FILTER (WHERE has_cart)) END
           AS abandonment_rate
FROM sessions GROUP BY 1
