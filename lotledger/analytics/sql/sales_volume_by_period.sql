-- Sales per year and per quarter.
WITH sales AS ${placed_sales}
SELECT 'quarter' AS period, year, quarter(contract_date)::INT AS quarter, count(*) AS sales
FROM sales WHERE year IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'year', year, NULL, count(*) FROM sales GROUP BY year
