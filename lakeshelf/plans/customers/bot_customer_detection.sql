-- Customers with more than 20 events in a minute.
WITH events AS (
    SELECT * EXCLUDE (survivor_rank)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM customer_events)
    WHERE survivor_rank = 1
), m AS (
    SELECT customer_id, date_trunc('minute', event_timestamp) AS minute, count(*) AS n
    FROM events WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, max(n) AS max_events_per_minute,
       count(*) FILTER (WHERE n > 20) AS busy_minutes,
       min(minute) FILTER (WHERE n > 20) AS first_busy_minute, sum(n) AS total_events
FROM m GROUP BY 1 HAVING count(*) FILTER (WHERE n > 20) > 0
