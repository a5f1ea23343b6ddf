-- Every sale paired with every candidate of the year before, of which the first five stay.
WITH placed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS sale_no, if(area_type = 'M' AND land_area_sqm > 0, land_area_sqm, NULL) AS area
    FROM ${stage_sales}
)
SELECT s.unique_row_id, s.property_id, s.unit_number, s.contract_date, s.sale_price,
       row_number() OVER (
           PARTITION BY s.sale_no
           ORDER BY abs(s.area - c.area) NULLS LAST, c.contract_date DESC, c.sale_price, c.unique_row_id
       )::INTEGER AS rank,
       c.unique_row_id AS comparable_row_id, c.contract_date AS comparable_date, c.sale_price AS comparable_price,
       abs(s.area - c.area) AS area_gap
FROM placed s JOIN placed c USING (postcode, suburb, property_type)
WHERE c.sale_price > 0 AND s.contract_date - c.contract_date BETWEEN 1 AND 365
QUALIFY rank <= 5
