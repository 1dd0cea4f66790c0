-- Monthly cohort retention.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), a AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM clean
    WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (
    SELECT cohort_month, cohort_size, CAST(unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM a)) + 1)) AS INTEGER) AS months_since
    FROM sizes
), act AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM a JOIN c USING (customer_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, g.cohort_size,
       coalesce(act.active_customers, 0) AS active_customers,
       coalesce(act.active_customers, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act USING (cohort_month, months_since)
