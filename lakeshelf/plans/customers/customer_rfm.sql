-- Recency, frequency, monetary value and quintile scores.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), k AS (
    SELECT *, CAST("timestamp" AS DATE) AS sale_date FROM clean
    WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
), c AS (
    SELECT customer_id, CAST((SELECT max(sale_date) FROM k) - max(sale_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, coalesce(sum(validated_revenue) FILTER (WHERE NOT isnan(validated_revenue)), 0.0) AS monetary
    FROM k GROUP BY 1
)
SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
          CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
          CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM c
