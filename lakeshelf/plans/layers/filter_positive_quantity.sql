-- Sales rows with quantity above 0.
SELECT * FROM pos_transactions WHERE quantity > 0
