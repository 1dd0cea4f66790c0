-- First row per event id by the other columns.
SELECT * EXCLUDE (survivor_rank) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM customer_events)
WHERE survivor_rank = 1
