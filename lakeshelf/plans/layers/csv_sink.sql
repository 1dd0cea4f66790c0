-- The sales feed, unchanged.
SELECT * FROM pos_transactions
