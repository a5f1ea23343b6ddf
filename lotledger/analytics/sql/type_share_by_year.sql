-- Each type's share of every year's sales.
SELECT year, property_type, count(*) AS sales, sum(sales) OVER (PARTITION BY year)::BIGINT AS year_sales,
       sales / year_sales AS share
FROM ${placed_sales}
WHERE year IS NOT NULL
GROUP BY year, property_type
