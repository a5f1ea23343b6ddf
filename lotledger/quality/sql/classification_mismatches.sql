-- The sales with a sign of a type that they do not have.
SELECT check_name, unique_row_id, property_id, contract_date, unit_number, street_number, property_category,
       property_type, property_type_flag
FROM (
    SELECT *, unnest(['section_mismatch', 'townhouse_mismatch', 'vacantland_mismatch']) AS check_name,
           unnest(['UNIT/APARTMENT', 'Townhouse', 'Vacant Land']) AS suggested_type,
           unnest([unit_number IS NOT NULL, regexp_matches(street_number, '[0-9]+\s?[A-Z]'), property_category = 'V'])
               AS suggested
    FROM ${stage_sales}
)
WHERE suggested AND suggested_type <> property_type
