WITH survivors AS (
    SELECT * FROM pos_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY store_id NULLS LAST,
        customer_id NULLS LAST, product_id NULLS LAST, category NULLS LAST, quantity NULLS LAST,
        price NULLS LAST, discount NULLS LAST, revenue NULLS LAST, payment_type NULLS LAST,
        region NULLS LAST, "timestamp" NULLS LAST, received_at NULLS LAST) = 1
), products AS (
    SELECT product_id, round(coalesce(sum(quantity * price * (1 - discount))
               FILTER (NOT isnan(quantity * price * (1 - discount))), 0), 4) AS revenue
    FROM survivors WHERE quantity > 0 AND price > 0 GROUP BY ALL
), ranked AS (
    SELECT product_id, revenue, sum(revenue) OVER () AS total,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS up_to
    FROM products
)
SELECT product_id, revenue, CASE WHEN total > 0 THEN up_to / total END AS cumulative_share,
       CASE WHEN total > 0 AND up_to - revenue < 0.8 * total THEN 'A'
            WHEN total > 0 AND up_to - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
