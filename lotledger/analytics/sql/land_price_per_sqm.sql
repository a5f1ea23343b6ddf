-- The median area of vacant land and its median price per square metre.
SELECT region, zoning, year, count(*) AS sales, median(land_area_sqm) AS median_area_sqm,
       median(sale_price / land_area_sqm) AS median_price_per_sqm
FROM ${priced_sales}
WHERE property_type = 'Vacant Land' AND area_type = 'M' AND land_area_sqm > 0 AND sale_price > 0
GROUP BY ALL
