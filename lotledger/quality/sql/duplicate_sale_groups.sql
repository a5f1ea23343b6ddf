-- Properties with several staged sales on one day.
SELECT property_id, contract_date, count(*) AS sales, count(DISTINCT unit_number) AS units,
       count(DISTINCT sale_price) AS prices, min(sale_price) AS min_price, max(sale_price) AS max_price
FROM ${stage_sales}
GROUP BY ALL
HAVING sales > 1
