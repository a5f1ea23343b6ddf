-- Each property as its most recent sale describes it.
SELECT DISTINCT ON (property_id)
       property_id, building_name, unit_number, street_number, street_name, suburb, postcode, zoning,
       property_category, property_description, area_type
FROM ${stage_sales}
WHERE property_id <> ''
ORDER BY contract_date DESC NULLS LAST, processed_datetime DESC NULLS LAST,
         building_name NULLS LAST, unit_number NULLS LAST, street_number NULLS LAST, street_name NULLS LAST,
         suburb NULLS LAST, postcode NULLS LAST, zoning NULLS LAST, property_category NULLS LAST,
         property_description NULLS LAST, area_type NULLS LAST
