-- Nulls, cardinality, skew, blanks and length of each ledger column.
WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sale_ledger) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS "nulls", count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       if(column_type = 'VARCHAR',
          coalesce(sum(n) FILTER (regexp_full_match(value, '[\t-\r\x{85}\p{Z}]*')), 0), NULL)::BIGINT AS blanks,
       if(column_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM (DESCRIBE sale_ledger) LEFT JOIN counted USING (column_name)
GROUP BY column_name, column_type
