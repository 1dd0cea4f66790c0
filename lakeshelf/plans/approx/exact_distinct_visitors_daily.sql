-- Exact distinct daily visitors.
WITH events AS (
    SELECT * EXCLUDE (survivor_rank)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM customer_events)
    WHERE survivor_rank = 1
)
SELECT CAST(event_timestamp AS DATE) AS event_date, count(DISTINCT customer_id) AS visitors,
       count(*) AS events
FROM events WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1
