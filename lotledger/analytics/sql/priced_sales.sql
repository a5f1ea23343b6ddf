-- The sales that have a date and a price.
SELECT * FROM ${placed_sales} WHERE year IS NOT NULL AND sale_price IS NOT NULL
