-- Transaction ids delivered more than once.
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (store_id, customer_id, product_id, category, quantity, price, discount,
                       revenue, payment_type, region, "timestamp", received_at)) AS distinct_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM pos_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
