-- Sales and their median price per year, region and type.
SELECT year, region, property_type, count(*) AS sales, median(sale_price) AS median_price
FROM ${placed_sales}
WHERE year IS NOT NULL
GROUP BY ALL
