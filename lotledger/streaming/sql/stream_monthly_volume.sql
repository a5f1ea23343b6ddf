-- Distinct sales per month of contract.
SELECT date_trunc('month', contract_date)::DATE AS month, count(*) AS sales, count(section_no) AS sales_with_unit
FROM ${stream_current_sales}
GROUP BY ALL
