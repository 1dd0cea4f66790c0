-- Daily digital activity.
WITH events AS (
    SELECT * EXCLUDE (survivor_rank)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM customer_events)
    WHERE survivor_rank = 1
), e AS (
    SELECT *, lower(trim(event_type)) AS kind FROM events WHERE event_timestamp IS NOT NULL
)
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT customer_id) AS active_customers,
       count(*) FILTER (WHERE kind = 'view') AS views,
       count(*) FILTER (WHERE kind = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE kind = 'purchase') AS purchases,
       count(*) FILTER (WHERE kind IS NULL OR kind NOT IN ('view', 'search', 'add_to_cart',
           'remove_from_cart', 'checkout', 'purchase', 'wishlist_add')) AS unknown_events
FROM e GROUP BY 1
