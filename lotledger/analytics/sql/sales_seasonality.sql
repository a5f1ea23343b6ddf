-- Each month's and quarter's share of the sales, and the years that the month led.
WITH months AS (
    SELECT year, month(contract_date) AS month, count(*) AS n, n = max(n) OVER (PARTITION BY year) AS peak
    FROM ${placed_sales} WHERE year IS NOT NULL GROUP BY 1, 2
), pooled AS (
    SELECT month::INT AS month, ((month + 2) // 3)::INT AS quarter, coalesce(sum(n), 0)::BIGINT AS sales,
           count(*) FILTER (peak) AS peak_years
    FROM range(1, 13) AS calendar(month) LEFT JOIN months USING (month) GROUP BY ALL
)
SELECT month, quarter, sales, sales / nullif(sum(sales) OVER (), 0) AS month_share,
       sum(sales) OVER (PARTITION BY quarter) / nullif(sum(sales) OVER (), 0) AS quarter_share, peak_years
FROM pooled
