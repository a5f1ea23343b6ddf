WITH sales AS (
    SELECT *, property_id <> '' AND unit_number IS NOT NULL AND count(DISTINCT unit_number) OVER deal > 1 AS shared,
           row_number() OVER (deal ORDER BY unit_number NULLS LAST) = 1 AS is_first
    FROM ${stage_sales}
    WHERE contract_date IS NOT NULL AND sale_price > 0
    WINDOW deal AS (PARTITION BY property_id, contract_date, settlement_date, sale_price)
)
SELECT year(contract_date)::INT AS year, count(*) AS priced_sales,
       count(*) FILTER (shared AND is_first) AS contracts, count(*) FILTER (shared) AS contract_sales,
       sum(sale_price)::DECIMAL(38, 0) AS recorded_value,
       coalesce(sum(sale_price) FILTER (shared AND NOT is_first), 0)::DECIMAL(38, 0) AS repeated_value,
       repeated_value::DOUBLE / recorded_value::DOUBLE AS repeated_share
FROM sales
GROUP BY 1
