-- The current version of each sale, and the number of its ledger rows.
SELECT DISTINCT ON (property_id, section_no, street_no, locality, contract_date, settlement_date)
       property_id, section_no, street_no, locality, contract_date, settlement_date,
       processed_datetime, sale_price, street_name,
       count(*) OVER (PARTITION BY property_id, section_no, street_no, locality, contract_date, settlement_date)
           AS ledger_rows
FROM sale_ledger
ORDER BY processed_datetime DESC NULLS LAST, sale_price NULLS FIRST, street_name NULLS FIRST
