-- Sales per region and type, as shares of both.
SELECT region, property_type, count(*) AS sales, sales / sum(sales) OVER (PARTITION BY region) AS share,
       sales / sum(sales) OVER (PARTITION BY property_type) AS share_of_type
FROM ${placed_sales}
GROUP BY region, property_type
