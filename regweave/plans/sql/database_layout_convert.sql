-- uses: species_scores_complete
SELECT motif_id, region_id, dense_rank() OVER (ORDER BY motif_id)::INT - 1 AS column_no, score
FROM species_scores_complete
WHERE species = 'velAur2'
