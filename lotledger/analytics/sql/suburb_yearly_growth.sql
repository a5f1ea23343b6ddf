-- Each suburb's yearly median price and its growth on the year before.
WITH years AS (
    SELECT suburb, postcode, year, count(*) AS priced_sales, median(sale_price) AS median_price
    FROM ${priced_sales} WHERE suburb IS NOT NULL AND postcode IS NOT NULL GROUP BY ALL
)
SELECT y.*, 100 * (y.median_price - p.median_price) / p.median_price AS growth_pct
FROM years y
LEFT JOIN years p ON p.suburb = y.suburb AND p.postcode = y.postcode AND p.year = y.year - 1 AND p.median_price > 0
