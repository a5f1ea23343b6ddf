-- Ledger rows, versions and sales per contract year.
SELECT year(contract_date)::INT AS year, count(*) AS ledger_rows,
       count(DISTINCT (sale, street_name, sale_price)) AS after_exact, count(DISTINCT sale) AS after_latest,
       (ledger_rows - after_latest) / ledger_rows AS removed_share
FROM (
    SELECT *, (property_id, section_no, street_no, locality, contract_date, settlement_date) AS sale FROM sale_ledger
)
GROUP BY year
