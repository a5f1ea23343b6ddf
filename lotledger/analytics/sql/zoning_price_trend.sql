-- Each zoning code's yearly median price and its growth on the year before.
WITH years AS (
    SELECT zoning, year, count(*) AS priced_sales, median(sale_price) AS median_price FROM ${priced_sales} GROUP BY ALL
)
SELECT y.*, 100 * (y.median_price - p.median_price) / p.median_price AS growth_pct
FROM years y LEFT JOIN years p ON p.zoning IS NOT DISTINCT FROM y.zoning AND p.year = y.year - 1 AND p.median_price > 0
