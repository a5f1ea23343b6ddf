-- The staged sales by year and type, before and after the merge.
WITH readings AS (
    SELECT *, true AS is_before FROM ${stage_sales}
    UNION ALL
    SELECT *, false FROM ${staging_incremental_refresh}
)
SELECT year(contract_date)::INTEGER AS year, property_type,
       count(*) FILTER (is_before) AS sales_before, count(*) FILTER (NOT is_before) AS sales_after,
       (sum(sale_price) FILTER (is_before))::DECIMAL(38, 0) AS value_before,
       (sum(sale_price) FILTER (NOT is_before))::DECIMAL(38, 0) AS value_after
FROM readings
GROUP BY ALL
