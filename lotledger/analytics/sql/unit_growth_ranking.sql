-- All suburbs in the order of their growth in median unit price from 2001 to 2024.
WITH ends AS (
    SELECT suburb, postcode,
           count(*) FILTER (year = 2001) AS sales_2001, count(*) FILTER (year = 2024) AS sales_2024,
           median(sale_price) FILTER (year = 2001) AS median_2001,
           median(sale_price) FILTER (year = 2024) AS median_2024
    FROM ${priced_sales}
    WHERE property_type = 'UNIT/APARTMENT' AND suburb IS NOT NULL AND postcode IS NOT NULL
    GROUP BY ALL
), eligible AS (
    SELECT *, 100 * (median_2024 - median_2001) / median_2001 AS growth_pct
    FROM ends WHERE median_2001 > 0 AND median_2024 IS NOT NULL
)
SELECT row_number() OVER (ORDER BY growth_pct DESC, suburb, postcode)::INT AS growth_rank, * FROM eligible
