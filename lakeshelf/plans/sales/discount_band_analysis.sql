-- Volume and revenue by discount band.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
)
SELECT CASE WHEN discount IS NULL THEN 'unknown' WHEN discount < 0 THEN 'negative'
            WHEN discount = 0 THEN 'none' WHEN discount <= 0.1 THEN 'up_to_10'
            WHEN discount <= 0.25 THEN 'up_to_25' WHEN discount <= 0.5 THEN 'up_to_50'
            ELSE 'over_50' END AS band,
       count(*) AS transactions, sum(quantity) AS units, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue,
       avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price
FROM clean GROUP BY 1
