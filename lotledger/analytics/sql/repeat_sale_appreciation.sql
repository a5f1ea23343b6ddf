-- Each sale of a dwelling beside the one before it.
WITH days AS (
    SELECT DISTINCT ON (property_id, unit_number, contract_date) property_id, unit_number, contract_date, sale_price
    FROM ${stage_sales}
    WHERE property_id <> '' AND contract_date IS NOT NULL AND sale_price > 0
    ORDER BY processed_datetime DESC NULLS LAST, sale_price DESC
), pairs AS (
    SELECT *, lag(contract_date) OVER history AS previous_date, lag(sale_price) OVER history AS previous_price
    FROM days
    WINDOW history AS (PARTITION BY property_id, unit_number ORDER BY contract_date)
)
SELECT *, (contract_date - previous_date)::INT AS days_held,
       100::DOUBLE * (sale_price - previous_price) / previous_price AS gain_pct,
       if(days_held >= 365, 100 * (pow(sale_price / previous_price, 365.25::DOUBLE / days_held) - 1), NULL)
           AS annual_growth_pct
FROM pairs
WHERE previous_date IS NOT NULL
