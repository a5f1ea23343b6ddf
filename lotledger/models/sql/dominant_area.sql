-- Per postcode, the small statistical area with its largest share.
SELECT DISTINCT ON (postcode) * EXCLUDE (ratio_from_to)
FROM postcode_areas
WHERE postcode IS NOT NULL
ORDER BY if(isnan(ratio_from_to), NULL, ratio_from_to) DESC NULLS LAST,
         sa2_code NULLS LAST, sa2_name NULLS LAST, sa3_code NULLS LAST, sa3_name NULLS LAST,
         sa4_code NULLS LAST, sa4_name NULLS LAST
