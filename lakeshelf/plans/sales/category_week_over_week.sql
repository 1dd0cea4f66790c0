-- Weekly category revenue and growth on the week before.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), dated AS (SELECT *, CAST("timestamp" AS DATE) AS sale_date FROM clean WHERE "timestamp" IS NOT NULL), w AS (
    SELECT lower(trim(nfc_normalize(category))) AS category, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
           coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue
    FROM dated GROUP BY 1, 2
), p AS (
    SELECT w.*, min(week_start) OVER (PARTITION BY category) AS first_week,
           (SELECT revenue FROM w AS q WHERE q.category IS NOT DISTINCT FROM w.category
                AND q.week_start = w.week_start - 7) AS prev
    FROM w
), q AS (
    SELECT category, week_start, revenue,
           CASE WHEN week_start = first_week THEN NULL ELSE coalesce(prev, 0.0) END AS prev_revenue
    FROM p
)
SELECT *, CASE WHEN prev_revenue <> 0 THEN (revenue - prev_revenue) / prev_revenue END AS growth FROM q
