-- Contracts and settlements on every day of the calendar.
WITH sales AS ${stage_sales}
SELECT *,
       (SELECT count(*) FROM sales WHERE contract_date = full_date) AS contracts,
       (SELECT count(*) FROM sales WHERE settlement_date = full_date) AS settlements
FROM ${dim_dates}
