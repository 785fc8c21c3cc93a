-- uses: scores_to_rankings
SELECT * EXCLUDE (species), max(rank) OVER () + 1 AS n_regions
FROM scores_to_rankings
WHERE species = 'velAur2'
