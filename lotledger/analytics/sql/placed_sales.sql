-- The staged sales with their contract year and their region.
SELECT s.*, year(contract_date)::INT AS year, gccsa_name AS region, gccsa_code AS region_code
FROM ${stage_sales} s LEFT JOIN ${dominant_region} USING (postcode)
