-- Holding times, gains and losses per year of resale.
SELECT year(contract_date)::INT AS year, count(*) AS resales,
       count(*) FILTER (sale_price < previous_price) / count(*) AS loss_share,
       median(days_held) AS median_days_held, median(gain_pct) AS median_gain_pct,
       median(annual_growth_pct) AS median_annual_growth_pct
FROM ${repeat_sale_appreciation}
GROUP BY ALL
