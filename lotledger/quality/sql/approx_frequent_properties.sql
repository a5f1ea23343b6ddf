-- The property ids that hold at least 0.2% of the ledger.
SELECT property_id, count(*) AS estimated_rows, sum(estimated_rows) OVER ()::BIGINT AS total_rows
FROM sale_ledger
GROUP BY property_id
QUALIFY estimated_rows * 500 >= total_rows
