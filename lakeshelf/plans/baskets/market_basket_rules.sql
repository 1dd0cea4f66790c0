WITH baskets AS (
    SELECT DISTINCT receipt_id, product_id FROM receipt_lines WHERE quantity > 0 AND price > 0
), holding AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL
), pairs AS (
    SELECT a.product_id, b.product_id AS with_product_id, count(*) AS baskets
    FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 5
), total AS (SELECT count(DISTINCT receipt_id) AS n FROM baskets)
SELECT p.product_id, p.with_product_id, p.baskets, p.baskets / total.n AS support,
       p.baskets / h.n AS confidence, (p.baskets / h.n) / (w.n / total.n) AS lift
FROM pairs p JOIN holding h ON h.product_id = p.product_id
JOIN holding w ON w.product_id = p.with_product_id, total
