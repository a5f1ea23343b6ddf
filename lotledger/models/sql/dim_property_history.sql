-- Each property's periods of unchanged zoning, category and council.
WITH observations AS (
    SELECT DISTINCT ON (property_id, contract_date) *, [zoning, property_category, lga_code] AS state
    FROM ${stage_sales}
    WHERE property_id <> '' AND contract_date IS NOT NULL
    ORDER BY processed_datetime DESC NULLS LAST, zoning NULLS LAST, property_category NULLS LAST, lga_code NULLS LAST
), starts AS (
    SELECT * FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY property_id ORDER BY contract_date)
)
SELECT property_id, (row_number() OVER timeline)::INT AS version, zoning, property_category, lga_code,
       contract_date AS valid_from, lead(contract_date) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY property_id ORDER BY contract_date)
