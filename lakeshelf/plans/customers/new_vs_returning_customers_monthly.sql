-- New, returning and anonymous buyers per month.
WITH clean AS (
    SELECT * EXCLUDE (survivor_rank), quantity * price * (1 - discount) AS validated_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST, discount ASC NULLS LAST, revenue ASC NULLS LAST, payment_type ASC NULLS LAST, region ASC NULLS LAST, "timestamp" ASC NULLS LAST, received_at ASC NULLS LAST) AS survivor_rank FROM pos_transactions)
    WHERE survivor_rank = 1 AND quantity > 0 AND price > 0
), r AS (
    SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM clean WHERE "timestamp" IS NOT NULL
), b AS (SELECT DISTINCT customer_id, month FROM r WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first FROM b GROUP BY 1),
k AS (
    SELECT b.month, count(*) FILTER (WHERE b.month = f.first) AS new_customers,
           count(*) FILTER (WHERE b.month > f.first) AS returning_customers
    FROM b JOIN f USING (customer_id) GROUP BY 1
), t AS (
    SELECT month, count(*) AS transactions,
           count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_transactions
    FROM r GROUP BY 1
)
SELECT t.month, coalesce(k.new_customers, 0) AS new_customers,
       coalesce(k.returning_customers, 0) AS returning_customers,
       t.anonymous_transactions, t.transactions
FROM t LEFT JOIN k USING (month)
