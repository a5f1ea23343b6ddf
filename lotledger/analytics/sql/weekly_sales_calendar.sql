-- Contracts, settlements and pending sales in every week of the calendar.
WITH sales AS ${stage_sales},
weeks AS (SELECT year_week_id, min(full_date) AS first_day, max(full_date) AS last_day FROM ${dim_dates} GROUP BY ALL)
SELECT *,
       (SELECT count(*) FROM sales WHERE contract_date BETWEEN first_day AND last_day) AS contracts,
       (SELECT count(*) FROM sales WHERE settlement_date BETWEEN first_day AND last_day) AS settlements,
       (SELECT median(sale_price) FROM sales WHERE contract_date BETWEEN first_day AND last_day) AS median_price,
       (SELECT count(*) FROM sales WHERE contract_date <= last_day AND settlement_date > last_day) AS pending
FROM weeks
