-- Control totals of the ledger per contract year.
SELECT year(contract_date)::INT AS contract_year, count(*) AS row_count,
       count(DISTINCT unique_row_id) AS distinct_keys, sum(sale_price)::DECIMAL(38, 0) AS total_price,
       min(contract_date)::DATE AS first_contract, max(contract_date)::DATE AS last_contract
FROM sale_ledger
GROUP BY ALL
