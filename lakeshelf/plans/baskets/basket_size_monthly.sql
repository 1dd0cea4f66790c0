WITH receipts AS (
    SELECT store_id, receipt_id, min("timestamp") AS paid_at, count(DISTINCT product_id) AS products,
           sum(quantity) AS units,
           coalesce(sum(quantity * price) FILTER (NOT isnan(price)), 0) AS value
    FROM (SELECT DISTINCT * FROM receipt_lines WHERE quantity > 0 AND price > 0)
    GROUP BY ALL
)
SELECT store_id, date_trunc('month', paid_at)::DATE AS month, count(*) AS receipts,
       avg(products) AS avg_products, avg(units) AS avg_units, avg(value) AS avg_value,
       median(value) AS median_value
FROM receipts WHERE paid_at IS NOT NULL
GROUP BY ALL
