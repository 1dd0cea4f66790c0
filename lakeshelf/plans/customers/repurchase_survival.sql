-- Kaplan-Meier estimate of the wait for the next purchase in a category.
WITH clean AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), days AS (
    SELECT DISTINCT customer_id, lower(trim(nfc_normalize(category))) AS category, "timestamp"::date AS day
    FROM clean WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL AND category IS NOT NULL
), waits AS (
    SELECT category, lead(day) OVER (PARTITION BY customer_id, category ORDER BY day) AS next_day,
           coalesce(next_day, (SELECT max(day) FROM days)) - day AS days
    FROM days
), ended AS (
    SELECT category, days, count(*) AS repurchased FROM waits WHERE next_day IS NOT NULL GROUP BY ALL
), risks AS (
    SELECT e.category, e.days, e.repurchased, count(*) AS at_risk
    FROM ended e JOIN waits w ON w.category = e.category AND w.days >= e.days GROUP BY ALL
)
SELECT category, days::int AS days, at_risk, repurchased,
       product(1 - repurchased / at_risk) OVER (PARTITION BY category ORDER BY days) AS waiting_share
FROM risks
