-- The current version of each sale, cleaned and classified.
WITH survivors AS (
    SELECT DISTINCT ON (property_id, section_no, street_no, locality, contract_date, settlement_date) *
    FROM ${collapse_exact_duplicates}
    ORDER BY processed_datetime DESC NULLS LAST, sale_price NULLS FIRST, street_name NULLS FIRST
), stripped AS (
    SELECT unique_row_id, lga_code, property_id, postcode, processed_datetime, contract_date, settlement_date,
           land_area_sqm, sale_price,
           regexp_replace(
               COLUMNS('_name$|_no$|locality|area_type|zoning|category|description'),
               '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM survivors
), signs AS (
    SELECT *, concat(
        if(upper(property_category) = 'V', 'V', ''),
        if(section_no IS NOT NULL, 'U', ''),
        if(regexp_matches(upper(street_no), '^[0-9]+\s?[A-Z]'), 'T', '')) AS signs
    FROM stripped
)
SELECT unique_row_id, lga_code, property_id, processed_datetime,
       contract_date::DATE AS contract_date, settlement_date::DATE AS settlement_date,
       nullif(building_name, '') AS building_name, nullif(section_no, '') AS unit_number,
       nullif(street_no, '') AS street_number, upper(street_name) AS street_name, upper(locality) AS suburb,
       postcode, land_area_sqm, upper(area_type) AS area_type, upper(zoning) AS zoning, sale_price,
       upper(property_category) AS property_category, upper(property_description) AS property_description,
       CASE signs[1] WHEN 'V' THEN 'Vacant Land' WHEN 'U' THEN 'UNIT/APARTMENT' WHEN 'T' THEN 'Townhouse'
            ELSE 'HOUSE' END AS property_type,
       CASE signs[1:2] WHEN 'VU' THEN 'UNIT_WITH_VACANTLAND_FLAG' WHEN 'VT' THEN 'TOWNHOUSE_WITH_VACANTLAND_FLAG'
            WHEN 'UT' THEN 'TOWNHOUSE_WITH_UNIT_FLAG' END AS property_type_flag
FROM signs
