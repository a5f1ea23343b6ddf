-- Statistical areas ranked by their median yearly growth.
WITH placed AS (
    SELECT unnest(['sa4', 'sa2']) AS area_level, unnest([sa4_code, sa2_code]) AS area_code, year, sale_price
    FROM ${priced_sales} JOIN ${dominant_area} USING (postcode)
), years AS (
    SELECT area_level, area_code, year, median(sale_price) AS price FROM placed GROUP BY ALL
), growth AS (
    SELECT area_level, area_code, 100 * (y.price - p.price) / p.price AS pct
    FROM years y JOIN years p USING (area_level, area_code)
    WHERE p.year = y.year - 1 AND p.price > 0
)
SELECT area_level, area_code, count(*) AS growth_years, median(pct) AS median_growth_pct, avg(pct) AS mean_growth_pct,
       rank() OVER (PARTITION BY area_level ORDER BY round(median(pct), 6) DESC)::INT AS growth_rank
FROM growth
GROUP BY area_level, area_code
