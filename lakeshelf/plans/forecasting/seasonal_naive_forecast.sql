-- Next week's units: the same weekday one week earlier.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), daily AS (
    SELECT store_id, lower(trim(nfc_normalize(category))) AS category, CAST("timestamp" AS DATE) AS day, sum(quantity) AS units
    FROM clean WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
), a AS (SELECT max(day) AS as_of FROM daily),
pairs AS (SELECT DISTINCT store_id, category FROM daily, a WHERE day > as_of - 28),
grid AS (
    SELECT p.store_id, p.category, CAST(a.as_of + CAST(s AS INTEGER) AS DATE) AS forecast_date
    FROM pairs p, a, range(1, 8) AS r(s)
)
SELECT g.store_id, g.category, g.forecast_date, coalesce(d.units, 0) AS forecast_units
FROM grid g LEFT JOIN daily d ON d.store_id = g.store_id AND d.category IS NOT DISTINCT FROM g.category
                            AND d.day = g.forecast_date - 7
