-- Sales rows with the cent-rounded decimal net amount.
SELECT *, CAST(round(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(price AS DECIMAL(18,6))
                     * (1 - CAST(discount AS DECIMAL(18,6))), 2) AS DOUBLE) AS rounded_revenue
FROM pos_transactions
