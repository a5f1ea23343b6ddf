-- Sales per type, the largest duplicate groups, and counts of nulls and of the listed mismatches.
WITH mismatches AS ${classification_mismatches}
SELECT 'PROPERTY_TYPE_DISTRIBUTION' AS check_type, property_type, sales AS total_rows FROM ${sales_volume_by_type}
UNION ALL
(SELECT 'DUPLICATES', property_id, sales FROM ${duplicate_sale_groups} ORDER BY sales DESC, property_id LIMIT 20)
UNION ALL BY NAME
SELECT 'NULL_CHECKS' AS check_type, count(*) AS total_rows,
       count(*) - count(COLUMNS('^(property_id|sale_price|property_type)$')) AS 'null_\1',
       (SELECT count(*) FROM mismatches WHERE check_name = 'section_mismatch') AS section_mismatch,
       (SELECT count(*) FROM mismatches WHERE check_name = 'townhouse_mismatch') AS townhouse_mismatch,
       (SELECT count(*) FROM mismatches WHERE check_name = 'vacantland_mismatch') AS vacantland_mismatch
FROM ${stage_sales}
