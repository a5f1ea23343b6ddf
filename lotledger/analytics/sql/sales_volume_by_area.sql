-- Yearly sales at three levels of area.
SELECT *, count(*) AS sales
FROM (
    SELECT unnest(['region', 'sa4', 'sa2']) AS area_level, unnest([region_code, sa4_code, sa2_code]) AS area_code,
           unnest([region, sa4_name, sa2_name]) AS area_name, year
    FROM ${placed_sales} LEFT JOIN ${dominant_area} USING (postcode)
    WHERE year IS NOT NULL
)
GROUP BY ALL
