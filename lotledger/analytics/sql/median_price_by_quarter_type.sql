-- The median price per quarter and type, and that of a year before.
WITH quarters AS (
    SELECT year, quarter(contract_date)::INT AS quarter, property_type, count(*) AS priced_sales,
           median(sale_price) AS median_price
    FROM ${priced_sales} GROUP BY ALL
)
SELECT q.*, p.median_price AS year_ago_median
FROM quarters q
LEFT JOIN quarters p ON p.year = q.year - 1 AND p.quarter = q.quarter AND p.property_type = q.property_type
