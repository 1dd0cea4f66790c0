-- Store days beyond three standard deviations.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), dated AS (SELECT *, CAST("timestamp" AS DATE) AS sale_date FROM clean WHERE "timestamp" IS NOT NULL), daily AS (SELECT store_id, sale_date, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue FROM dated GROUP BY 1, 2), s AS (
    SELECT *, avg(revenue) OVER (PARTITION BY store_id) AS mean_revenue,
              stddev_pop(revenue) OVER (PARTITION BY store_id) AS std_revenue
    FROM daily
)
SELECT *, (revenue - mean_revenue) / std_revenue AS z_score FROM s
WHERE std_revenue > 0 AND abs((revenue - mean_revenue) / std_revenue) > 3
