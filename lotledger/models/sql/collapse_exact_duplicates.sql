-- One row per version of a sale, with its number of copies.
SELECT min(unique_row_id) AS unique_row_id, min(lga_code) AS lga_code, property_id,
       max(processed_datetime) AS processed_datetime, min(building_name) AS building_name,
       section_no, street_no, street_name, locality, min(postcode) AS postcode,
       min(land_area_sqm) AS land_area_sqm, min(area_type) AS area_type,
       contract_date, settlement_date, sale_price, min(zoning) AS zoning,
       min(property_category) AS property_category, min(property_description) AS property_description,
       count(*) AS copies
FROM sale_ledger
GROUP BY ALL
