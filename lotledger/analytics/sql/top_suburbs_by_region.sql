-- Each region's share of the ranked suburbs and of the first ten.
SELECT gccsa_name AS region, count(*) AS eligible_suburbs, count(*) FILTER (growth_rank <= 10) AS top_suburbs,
       eligible_suburbs / sum(eligible_suburbs) OVER () AS eligible_share,
       top_suburbs / sum(top_suburbs) OVER () AS top_share
FROM ${unit_growth_ranking} LEFT JOIN ${dominant_region} USING (postcode)
GROUP BY region
