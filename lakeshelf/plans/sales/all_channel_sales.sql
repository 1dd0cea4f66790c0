WITH clean AS (
    SELECT * FROM (
        SELECT * FROM pos_transactions
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY store_id NULLS LAST,
            customer_id NULLS LAST, product_id NULLS LAST, category NULLS LAST, quantity NULLS LAST,
            price NULLS LAST, discount NULLS LAST, revenue NULLS LAST, payment_type NULLS LAST,
            region NULLS LAST, "timestamp" NULLS LAST, received_at NULLS LAST) = 1)
    WHERE quantity > 0 AND price > 0
), categories AS (
    SELECT product_id, lower(trim(nfc_normalize(category))) AS category FROM clean
    WHERE category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, lower(trim(nfc_normalize(category)))) = 1
), regions AS (
    SELECT store_id, lower(trim(nfc_normalize(region))) AS region FROM clean
    WHERE region IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, lower(trim(nfc_normalize(region)))) = 1
), lines AS (
    SELECT 'TILL' AS channel, transaction_id AS line_id, store_id, customer_id, product_id, quantity,
           quantity * price * (1 - discount) AS revenue, "timestamp" FROM clean
    UNION ALL
    SELECT 'SELF_CHECKOUT', receipt_id || '-' || line_no, store_id, customer_id, product_id, quantity,
           quantity * price, "timestamp"
    FROM (SELECT DISTINCT * FROM receipt_lines) WHERE quantity > 0 AND price > 0
)
SELECT channel, line_id, store_id, customer_id, product_id, category, region, quantity, revenue, "timestamp"
FROM lines LEFT JOIN categories USING (product_id) LEFT JOIN regions USING (store_id)
