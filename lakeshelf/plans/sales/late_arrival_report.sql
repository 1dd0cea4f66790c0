-- Arrival lag per feed and event day.
WITH rows AS (
    SELECT 'pos_transactions' AS feed, CAST("timestamp" AS DATE) AS event_date,
           epoch_us(received_at) - epoch_us("timestamp") AS lag
    FROM pos_transactions WHERE "timestamp" IS NOT NULL
    UNION ALL
    SELECT 'customer_events', CAST(event_timestamp AS DATE),
           epoch_us(received_at) - epoch_us(event_timestamp)
    FROM customer_events WHERE event_timestamp IS NOT NULL
)
SELECT feed, event_date, count(*) AS total_rows,
       count(*) FILTER (WHERE lag > 86400000000) AS late_rows,
       count(*) FILTER (WHERE lag > 604800000000) AS very_late_rows,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM rows GROUP BY 1, 2
