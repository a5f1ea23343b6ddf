-- Each flag's share of every year's sales.
SELECT year, property_type_flag, count(*) AS sales, sales / sum(sales) OVER (PARTITION BY year) AS share
FROM ${placed_sales}
GROUP BY year, property_type_flag
