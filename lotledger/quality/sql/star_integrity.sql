-- Missing and unknown keys on each link from the sales to a lookup.
WITH days AS (SELECT full_date FROM ${dim_dates}),
links AS (SELECT unnest(['contract_date', 'settlement_date', 'lga', 'region', 'area']) AS link),
keys AS (
    SELECT unnest(['contract_date', 'settlement_date', 'lga', 'region', 'area']) AS link, 1 AS sale,
           unnest([contract_date::VARCHAR, settlement_date::VARCHAR, lga_code, postcode, postcode]) AS key,
           unnest(found) AS found
    FROM (
        SELECT *, [
            contract_date IN (FROM days), settlement_date IN (FROM days), lga_code IN (SELECT lga_code FROM lga_names),
            postcode IN (SELECT postcode FROM ${dominant_region}), postcode IN (SELECT postcode FROM postcode_areas)
        ] AS found
        FROM ${stage_sales}
    )
)
SELECT link, count(sale) AS sales, count(sale) - count(key) AS null_keys,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_values
FROM links LEFT JOIN keys USING (link)
GROUP BY link
