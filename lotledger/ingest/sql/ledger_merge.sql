-- The ledger after the insert-only merge of all yearly batches.
SELECT * FROM sale_ledger
UNION ALL
SELECT * EXCLUDE (archive_year) FROM ${unmatched_sales}
