-- The ten suburbs with the greatest growth in median unit price.
SELECT * FROM ${unit_growth_ranking} WHERE growth_rank <= 10
