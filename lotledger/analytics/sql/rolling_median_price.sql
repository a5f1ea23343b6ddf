-- The median price of the twelve months that end with each month.
SELECT region, property_type, (date_trunc('month', contract_date) + to_months(ahead::INT))::DATE AS month,
       count(*) AS window_sales, median(sale_price) AS median_price
FROM (SELECT *, unnest(range(12)) AS ahead FROM ${priced_sales})
GROUP BY ALL
