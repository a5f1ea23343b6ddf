-- Each suburb's median yearly growth.
SELECT suburb, postcode, count(*) AS growth_years, min(year) AS first_year, max(year) AS last_year,
       median(growth_pct) AS median_growth_pct
FROM ${suburb_yearly_growth}
WHERE growth_pct IS NOT NULL
GROUP BY ALL
