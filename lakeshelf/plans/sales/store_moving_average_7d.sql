-- Trailing seven-day mean over a gap-free store calendar.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), dated AS (SELECT *, CAST("timestamp" AS DATE) AS sale_date FROM clean WHERE "timestamp" IS NOT NULL), daily AS (SELECT store_id, sale_date, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue FROM dated GROUP BY 1, 2), span AS (SELECT store_id, min(sale_date) AS f, max(sale_date) AS l FROM daily GROUP BY 1),
cal AS (SELECT store_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span),
filled AS (SELECT c.store_id, c.sale_date, coalesce(d.revenue, 0.0) AS revenue
           FROM cal c LEFT JOIN daily d USING (store_id, sale_date))
SELECT store_id, sale_date, revenue,
       avg(revenue) OVER (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
