-- The values that break the declared checks.
WITH sales AS ${stage_sales}, locations AS ${dim_location},
cells AS (
    SELECT 'stage_sales' AS model,
           unnest(['unique_row_id', 'property_id', 'sale_price', 'property_type']) AS column_name,
           unnest([unique_row_id, property_id, sale_price::VARCHAR, property_type]) AS value
    FROM sales
    UNION ALL
    SELECT 'dim_dates', unnest(['date_id', 'full_date']), unnest([date_id::VARCHAR, full_date::VARCHAR])
    FROM ${dim_dates}
    UNION ALL
    SELECT 'dim_location', unnest(['location_id', 'postcode', 'suburb', 'lga_code', 'gccsa_code', 'gccsa_name']),
           unnest([location_id, postcode, suburb, lga_code, gccsa_code, gccsa_name])
    FROM locations
    UNION ALL
    SELECT 'postcode_regions', 'postcode', postcode FROM postcode_regions
), counted AS (
    SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
)
SELECT model, test, column_name, value, row_count
FROM ${declared_checks} JOIN counted USING (model, column_name)
WHERE CASE WHEN value IS NULL THEN test = 'not_null'
           WHEN test = 'unique' THEN row_count > 1
           WHEN test = 'accepted_values' THEN NOT list_contains(accepted, value)
           WHEN test = 'relationships' THEN NOT EXISTS (FROM sales WHERE postcode = value) END
