-- Failing rows per event expectation.
WITH t AS (SELECT count(*) AS n FROM customer_events),
dup AS (SELECT coalesce(sum(c), 0) AS f FROM (SELECT count(*) AS c FROM customer_events
        GROUP BY event_id HAVING count(*) > 1)),
r AS (
    SELECT count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'search', 'add_to_cart', 'remove_from_cart', 'checkout', 'purchase', 'wishlist_add')) AS event_type_known,
           count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_not_null,
           count(*) FILTER (WHERE event_timestamp IS NULL) AS event_timestamp_not_null,
           count(*) FILTER (WHERE received_at < event_timestamp) AS received_not_before_event
    FROM customer_events
), l AS (
    SELECT 'event_id_unique' AS rule, f AS failed_rows FROM dup
    UNION ALL SELECT 'event_type_known', event_type_known FROM r
    UNION ALL SELECT 'customer_id_not_null', customer_id_not_null FROM r
    UNION ALL SELECT 'event_timestamp_not_null', event_timestamp_not_null FROM r
    UNION ALL SELECT 'received_not_before_event', received_not_before_event FROM r
)
SELECT rule, (SELECT n FROM t) AS total_rows, failed_rows, failed_rows = 0 AS passed FROM l
