-- Clean events per event type as spelled.
SELECT event_type, count(*) AS "count"
FROM (
    SELECT event_type, row_number() OVER (
        PARTITION BY event_id
        ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                 event_type ASC NULLS LAST, event_timestamp ASC NULLS LAST,
                 received_at ASC NULLS LAST) AS survivor_rank
    FROM customer_events
)
WHERE survivor_rank = 1
GROUP BY event_type
