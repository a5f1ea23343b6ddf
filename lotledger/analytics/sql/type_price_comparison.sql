-- The yearly median price of each type in a column of its own.
SELECT year,
       median(sale_price) FILTER (property_type = 'HOUSE') AS house_median,
       median(sale_price) FILTER (property_type = 'UNIT/APARTMENT') AS unit_median,
       median(sale_price) FILTER (property_type = 'Townhouse') AS townhouse_median,
       median(sale_price) FILTER (property_type = 'Vacant Land') AS vacant_land_median
FROM ${priced_sales}
GROUP BY ALL
