-- Sales rows with quantity x price x (1 - discount).
SELECT *, quantity * price * (1 - discount) AS validated_revenue FROM pos_transactions
