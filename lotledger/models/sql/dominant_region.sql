-- Per postcode, the larger of its shares in the two modelled regions.
WITH candidates AS (
    SELECT postcode, gccsa_code_2021 AS gccsa_code, gccsa_name_2021 AS gccsa_name,
           if(isnan(ratio_from_to), NULL, ratio_from_to) AS ratio_from_to,
           count(DISTINCT gccsa_name_2021) OVER (PARTITION BY postcode)::INT AS regions
    FROM postcode_regions
    WHERE postcode IS NOT NULL AND gccsa_name_2021 IN ('Greater Sydney', 'Rest of NSW')
)
SELECT DISTINCT ON (postcode) *
FROM candidates
ORDER BY ratio_from_to DESC NULLS LAST, gccsa_code NULLS LAST, gccsa_name
