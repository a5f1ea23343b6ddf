-- The places that have sales, with their key and region.
SELECT DISTINCT md5(postcode || '-' || suburb || '-' || coalesce(lga_code, '_dbt_utils_surrogate_key_null_'))
           AS location_id,
       postcode, suburb, lga_code, gccsa_code, gccsa_name
FROM ${stage_sales} LEFT JOIN ${dominant_region} USING (postcode)
WHERE postcode IS NOT NULL AND suburb IS NOT NULL
