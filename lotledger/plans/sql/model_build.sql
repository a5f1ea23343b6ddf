-- The size and the check results of each model.
SELECT model,
       CASE model WHEN 'postcode_regions' THEN (SELECT count(*) FROM postcode_regions)
                  WHEN 'stage_sales' THEN (SELECT count(*) FROM ${stage_sales})
                  WHEN 'dim_location' THEN (SELECT count(*) FROM ${dim_location})
                  WHEN 'dim_dates' THEN (SELECT count(*) FROM ${dim_dates}) END AS row_count,
       count(*) AS tests, count(*) FILTER (status = 'warn') AS tests_warned,
       count(*) FILTER (status = 'fail') AS tests_failed
FROM ${schema_tests}
GROUP BY model
