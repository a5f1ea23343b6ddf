-- The staged sales with the keys that their dimensions hold for them.
SELECT unique_row_id, property_id, s.lga_code, date_id, location_id, processed_datetime, contract_date,
       settlement_date, sale_price, land_area_sqm, property_type
FROM ${stage_sales} s
LEFT JOIN ${dim_dates} d ON contract_date = full_date
LEFT JOIN ${dim_location} l
    ON s.postcode = l.postcode AND s.suburb = l.suburb AND s.lga_code IS NOT DISTINCT FROM l.lga_code
