-- The 18 checks of the model layer.
SELECT model, test, unnest(column_names) AS column_name, severity, accepted
FROM (VALUES
    ('stage_sales', 'unique', ['unique_row_id'], 'warn', NULL),
    ('stage_sales', 'not_null', ['unique_row_id', 'property_id', 'sale_price'], 'warn', NULL),
    ('stage_sales', 'not_null', ['property_type'], 'error', NULL),
    ('stage_sales', 'accepted_values', ['property_type'], 'error', ['Unit/Apartment', 'Townhouse', 'House']),
    ('dim_dates', 'unique', ['date_id'], 'error', NULL),
    ('dim_dates', 'not_null', ['date_id', 'full_date'], 'error', NULL),
    ('dim_location', 'unique', ['location_id'], 'error', NULL),
    ('dim_location', 'not_null', ['location_id', 'postcode', 'suburb', 'lga_code'], 'error', NULL),
    ('dim_location', 'relationships', ['postcode'], 'error', NULL),
    ('dim_location', 'accepted_values', ['gccsa_code'], 'error', ['1GSYD', '1RNSW']),
    ('dim_location', 'accepted_values', ['gccsa_name'], 'error', ['Greater Sydney', 'Rest of NSW']),
    ('postcode_regions', 'not_null', ['postcode'], 'error', NULL)
) AS checks(model, test, column_names, severity, accepted)
