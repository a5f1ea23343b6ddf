-- The yearly sales with their row keys.
SELECT archive_year,
       md5(concat(property_id, strftime(contract_date, '%Y-%m-%d %H:%M:%S'),
                  strftime(settlement_date, '%Y-%m-%d %H:%M:%S'), sale_price, postcode)) AS unique_row_id,
       * EXCLUDE (archive_year)
FROM yearly_sales
