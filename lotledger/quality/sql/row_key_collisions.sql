-- Row keys with several addresses or several sets of inputs.
SELECT unique_row_id, count(*) AS row_count,
       count(DISTINCT (section_no, street_no, street_name, locality)) AS addresses,
       count(DISTINCT (property_id, contract_date, settlement_date, sale_price, postcode)) AS key_inputs
FROM sale_ledger
GROUP BY ALL
HAVING addresses > 1 OR key_inputs > 1
