WITH records AS (
    SELECT * EXCLUDE (unique_row_id), true AS loaded FROM ${ledger_merge}
    UNION ALL
    SELECT * EXCLUDE (archive_year), false FROM yearly_sales
)
SELECT property_id, section_no, street_no, locality, contract_date, settlement_date, sale_price, street_name,
       CASE WHEN NOT bool_or(bool_or(loaded)) OVER sale THEN 'sale'
            WHEN NOT bool_or(loaded) THEN 'correction'
            WHEN max(processed_datetime) IS DISTINCT FROM max(processed_datetime) FILTER (loaded) THEN 'republication'
       END AS lost,
       max(processed_datetime) FILTER (NOT loaded) AS delivered_datetime,
       max(processed_datetime) FILTER (loaded) AS loaded_datetime
FROM records
GROUP BY property_id, section_no, street_no, locality, contract_date, settlement_date, sale_price, street_name
WINDOW sale AS (PARTITION BY property_id, section_no, street_no, locality, contract_date, settlement_date)
QUALIFY lost IS NOT NULL
