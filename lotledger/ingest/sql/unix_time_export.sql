-- The yearly sales with their times in whole seconds since 1970.
SELECT * REPLACE (
    epoch(date_trunc('second', processed_datetime))::BIGINT AS processed_datetime,
    epoch(date_trunc('second', contract_date))::BIGINT AS contract_date,
    epoch(date_trunc('second', settlement_date))::BIGINT AS settlement_date)
FROM yearly_sales
