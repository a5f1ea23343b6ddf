-- Missing and contradictory values per week of publication.
SELECT date_trunc('week', processed_datetime)::DATE AS week_start, count(*) AS row_count,
       count(*) FILTER (property_id = '') AS blank_property_ids, count(*) - count(sale_price) AS null_prices,
       count(*) - count(contract_date) AS null_contract_dates, count(*) - count(postcode) AS null_postcodes,
       count(*) FILTER (settlement_date < contract_date) AS settled_before_contract
FROM yearly_sales
GROUP BY ALL
