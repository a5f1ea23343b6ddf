-- Sales below a fifth or above five times the median of their peers.
SELECT unique_row_id, property_id, postcode, year, property_type, sale_price,
       count(*) OVER peers AS peer_sales, median(sale_price) OVER peers AS peer_median,
       if(sale_price < peer_median, 'low', 'high') AS direction
FROM ${priced_sales}
WHERE postcode IS NOT NULL
WINDOW peers AS (PARTITION BY postcode, year, property_type)
QUALIFY peer_sales >= 3 AND peer_median > 0 AND sale_price NOT BETWEEN peer_median / 5 AND peer_median * 5
