-- Store revenue ranked within its usual region.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), totals AS (
    SELECT store_id, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS revenue, count(*) AS transactions FROM clean GROUP BY store_id
), r AS (
    SELECT store_id, lower(trim(nfc_normalize(region))) AS region, count(*) AS n
    FROM clean WHERE region IS NOT NULL GROUP BY 1, 2
), usual AS (
    SELECT store_id, region FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, region) AS k FROM r)
    WHERE k = 1
)
SELECT t.store_id, u.region, t.revenue, t.transactions,
       CAST(rank() OVER (PARTITION BY u.region ORDER BY t.revenue DESC) AS INTEGER) AS region_rank
FROM totals t LEFT JOIN usual u USING (store_id)
