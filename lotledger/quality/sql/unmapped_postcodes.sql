-- Postcodes with sales but without a region.
WITH suburbs AS (
    SELECT postcode, suburb, count(*) AS n
    FROM ${placed_sales} WHERE postcode IS NOT NULL AND region IS NULL GROUP BY ALL
)
SELECT postcode, if(postcode IN (SELECT postcode FROM postcode_regions), 'other_region', 'not_listed') AS reason,
       sum(n)::BIGINT AS sales, first(suburb ORDER BY n DESC, suburb) FILTER (suburb IS NOT NULL) AS top_suburb
FROM suburbs
GROUP BY postcode
