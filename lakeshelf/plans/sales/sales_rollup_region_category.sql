-- Detail, region and total revenue levels.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), n AS (SELECT lower(trim(nfc_normalize(region))) AS region, lower(trim(nfc_normalize(category))) AS category, validated_revenue FROM clean)
SELECT 'detail' AS level, region, category, count(*) AS transactions, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue
FROM n GROUP BY region, category
UNION ALL
SELECT 'region', region, NULL, count(*), coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) FROM n GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) FROM n
