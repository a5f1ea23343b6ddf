-- What a correct load does with each year's rows.
WITH fates AS (
    SELECT archive_year, unique_row_id, unique_row_id IN (SELECT unique_row_id FROM sale_ledger) AS known,
           archive_year > min(archive_year) OVER (PARTITION BY unique_row_id) AS repeated
    FROM ${keyed_sales}
), years AS (
    SELECT archive_year, count(*) AS source_rows, count(*) AS keyed_rows,
           count(DISTINCT unique_row_id) AS distinct_keys, count(*) FILTER (known) AS already_loaded,
           count(*) FILTER (NOT known AND repeated) AS from_earlier_year,
           count(*) FILTER (NOT known AND NOT repeated) AS inserted_rows
    FROM fates GROUP BY ALL
)
SELECT *,
       ((SELECT count(*) FROM sale_ledger) + sum(inserted_rows) OVER (ORDER BY archive_year))::BIGINT
           AS ledger_rows_after,
       true AS balanced
FROM years
