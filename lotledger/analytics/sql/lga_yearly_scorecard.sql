-- Each year's councils, ranked by the value sold.
WITH totals AS (
    SELECT year(contract_date)::INT AS year, lga_code, lga_name, count(*) AS sales,
           count(DISTINCT nullif(property_id, '')) AS properties, sum(sale_price)::DECIMAL(38, 0) AS total_value,
           median(sale_price) AS median_price,
           count(*) FILTER (property_type = 'UNIT/APARTMENT') / count(*) AS unit_share
    FROM ${fact_sales} LEFT JOIN lga_names USING (lga_code)
    WHERE date_id IS NOT NULL AND lga_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY total_value DESC NULLS LAST)::INT AS value_rank FROM totals
