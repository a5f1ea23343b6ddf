-- The yearly median price per region, for each type and for all.
SELECT year, region, coalesce(property_type, 'ALL') AS property_type, count(*) AS priced_sales,
       median(sale_price) AS median_price
FROM ${priced_sales}
GROUP BY year, region, ROLLUP (property_type)
