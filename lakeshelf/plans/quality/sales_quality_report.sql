-- Failing rows per sales expectation.
WITH t AS (SELECT count(*) AS n FROM pos_transactions),
dup AS (SELECT coalesce(sum(c), 0) AS f FROM (SELECT count(*) AS c FROM pos_transactions
        WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)),
r AS (
    SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id_not_null,
           count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS quantity_positive,
           count(*) FILTER (WHERE price IS NULL OR isnan(price) OR price <= 0) AS price_positive,
           count(*) FILTER (WHERE discount IS NULL OR discount < 0 OR discount > 1) AS discount_in_range,
           count(*) FILTER (WHERE "timestamp" IS NULL) AS timestamp_not_null,
           count(*) FILTER (WHERE region IS NULL OR region NOT IN ('Metro', 'Harbor', 'Lakeside', 'Upland', 'Valley', 'Prairie')) AS region_known,
           count(*) FILTER (WHERE category IS NULL OR category NOT IN ('Bakery', 'Frozen', 'Fresh Produce', 'Pantry', 'Drinks', 'Home Care', 'Baby Care', 'Pet Care', 'Deli', nfc_normalize('Crème & Dairy'))) AS category_known
    FROM pos_transactions
), l AS (
    SELECT 'transaction_id_not_null' AS rule, transaction_id_not_null AS failed_rows FROM r
    UNION ALL SELECT 'transaction_id_unique', f FROM dup
    UNION ALL SELECT 'quantity_positive', quantity_positive FROM r
    UNION ALL SELECT 'price_positive', price_positive FROM r
    UNION ALL SELECT 'discount_in_range', discount_in_range FROM r
    UNION ALL SELECT 'timestamp_not_null', timestamp_not_null FROM r
    UNION ALL SELECT 'region_known', region_known FROM r
    UNION ALL SELECT 'category_known', category_known FROM r
)
SELECT rule, (SELECT n FROM t) AS total_rows, failed_rows, failed_rows = 0 AS passed FROM l
