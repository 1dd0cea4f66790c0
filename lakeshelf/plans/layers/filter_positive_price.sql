-- Sales rows with price above 0 (NaN kept).
SELECT * FROM pos_transactions WHERE price > 0
