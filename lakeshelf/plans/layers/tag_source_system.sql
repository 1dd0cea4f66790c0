-- Sales rows tagged with their source system.
SELECT *, 'POS_SYSTEM' AS source_system FROM pos_transactions
