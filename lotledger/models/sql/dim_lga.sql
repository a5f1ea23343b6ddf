-- The councils that have sales, with their names.
SELECT DISTINCT s.lga_code, n.lga_name, n.lga_code IS NOT NULL AS listed
FROM ${stage_sales} s LEFT JOIN lga_names n ON s.lga_code = n.lga_code
WHERE s.lga_code IS NOT NULL
