-- Sales and median price per year and type.
SELECT year, property_type, count(*) AS sales, count(sale_price) AS priced_sales, median(sale_price) AS median_price
FROM ${placed_sales}
WHERE year IS NOT NULL
GROUP BY ALL
