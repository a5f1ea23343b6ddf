-- The keyed rows whose key is neither in the ledger nor in an earlier year.
WITH keyed AS ${keyed_sales}
SELECT * FROM keyed k
WHERE NOT EXISTS (FROM sale_ledger l WHERE l.unique_row_id = k.unique_row_id)
  AND NOT EXISTS (FROM keyed e WHERE e.unique_row_id = k.unique_row_id AND e.archive_year < k.archive_year)
