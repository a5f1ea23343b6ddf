-- Each contract year of the ledger and of a full rebuild of staging, before and after the last archive year is merged.
WITH stamped AS MATERIALIZED (
    SELECT *, 0 AS inserted_in FROM sale_ledger
    UNION ALL BY NAME
    SELECT * EXCLUDE (archive_year), if(archive_year = (SELECT max(archive_year) FROM yearly_sales), 2, 1) AS inserted_in
    FROM ${unmatched_sales}
), ledgers AS (
    SELECT load_no, year(contract_date)::INTEGER AS contract_year,
           count(*) FILTER (inserted_in = load_no) AS inserted_rows, count(*) AS ledger_rows
    FROM stamped JOIN (VALUES (1), (2)) loads(load_no) ON inserted_in <= load_no
    GROUP BY ALL
), rebuilds AS (
    SELECT 1 AS load_no, * FROM (WITH sale_ledger AS (FROM stamped WHERE inserted_in <= 1) FROM ${stage_sales})
    UNION ALL
    SELECT 2, * FROM (WITH sale_ledger AS (FROM stamped) FROM ${stage_sales})
), staged AS (
    SELECT load_no, year(contract_date) AS contract_year, count(*) AS staged_sales,
           sum(sale_price)::DECIMAL(38, 0) AS staged_value
    FROM rebuilds
    GROUP BY ALL
)
SELECT l.*, staged_sales, staged_value
FROM ledgers l JOIN staged s ON l.load_no = s.load_no AND l.contract_year IS NOT DISTINCT FROM s.contract_year
