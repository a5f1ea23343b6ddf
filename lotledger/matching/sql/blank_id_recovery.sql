-- The ids found at the address of each sale that has none.
WITH sales AS ${stage_sales},
addresses AS (
    SELECT postcode, suburb, street_name, street_number, list(DISTINCT property_id) AS ids
    FROM sales WHERE property_id <> '' GROUP BY ALL
)
SELECT unique_row_id, contract_date, postcode, suburb, street_name, street_number,
       coalesce(len(ids), 0) AS candidates, if(len(ids) = 1, ids[1], NULL) AS recovered_property_id
FROM sales LEFT JOIN addresses USING (postcode, suburb, street_name, street_number)
WHERE property_id = ''
