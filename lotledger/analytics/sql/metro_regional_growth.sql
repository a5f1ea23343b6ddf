-- Both regions' yearly median price, its growth and its level against 2001.
WITH years AS (
    SELECT year, median(sale_price) FILTER (region = 'Greater Sydney') AS metro,
           median(sale_price) FILTER (region = 'Rest of NSW') AS regional
    FROM ${priced_sales} WHERE region IS NOT NULL GROUP BY ALL
)
SELECT y.year, y.metro AS metro_median, y.regional AS regional_median,
       if(p.metro > 0, 100 * (y.metro - p.metro) / p.metro, NULL) AS metro_growth_pct,
       if(p.regional > 0, 100 * (y.regional - p.regional) / p.regional, NULL) AS regional_growth_pct,
       100 * y.metro / (SELECT metro FROM years WHERE year = 2001 AND metro > 0) AS metro_index,
       100 * y.regional / (SELECT regional FROM years WHERE year = 2001 AND regional > 0) AS regional_index
FROM years y LEFT JOIN years p ON p.year = y.year - 1
