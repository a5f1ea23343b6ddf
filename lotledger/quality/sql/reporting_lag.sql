-- Days to settlement and to publication, per year and type.
SELECT year, property_type, count(*) AS sales,
       median(settlement_date - contract_date) AS median_settlement_days,
       median(processed_datetime::DATE - settlement_date) AS median_reporting_days,
       max(processed_datetime::DATE - settlement_date)::INT AS max_reporting_days,
       count(*) FILTER (settlement_date < contract_date) AS settled_before_contract,
       count(*) FILTER (year(processed_datetime) > year) AS published_in_later_year
FROM ${placed_sales}
WHERE year IS NOT NULL AND settlement_date IS NOT NULL AND processed_datetime IS NOT NULL
GROUP BY ALL
