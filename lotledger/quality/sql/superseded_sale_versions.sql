-- Every version of a sale but the current one, beside the current one.
WITH versions AS (
    SELECT property_id, section_no, street_no, locality, contract_date, settlement_date, street_name, sale_price,
           processed_datetime
    FROM ${collapse_exact_duplicates}
)
SELECT *, first_value(street_name) OVER sale AS current_street_name,
       first_value(sale_price) OVER sale AS current_sale_price,
       first_value(processed_datetime) OVER sale AS current_processed_datetime
FROM versions
WINDOW sale AS (
    PARTITION BY property_id, section_no, street_no, locality, contract_date, settlement_date
    ORDER BY processed_datetime DESC NULLS LAST, sale_price NULLS FIRST, street_name NULLS FIRST)
QUALIFY row_number() OVER sale > 1
