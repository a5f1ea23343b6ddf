-- Each type's sales, share and value.
SELECT property_type, count(*) AS sales, sales / sum(sales) OVER () AS share,
       sum(sale_price)::DECIMAL(38, 0) AS total_value
FROM ${stage_sales}
GROUP BY property_type
