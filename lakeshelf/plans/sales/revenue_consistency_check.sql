-- Clean sales whose revenue is not the cent-rounded net amount.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), e AS (
    SELECT transaction_id, revenue,
           CAST(round(CAST(quantity AS DECIMAL(10,0))
                      * TRY_CAST(price AS DECIMAL(18,6))
                      * (1 - CAST(discount AS DECIMAL(18,6))), 2) AS DOUBLE) AS expected_revenue
    FROM clean
)
SELECT *, revenue - expected_revenue AS difference FROM e
WHERE revenue IS NULL OR expected_revenue IS NULL OR abs(revenue - expected_revenue) > 0.005
