-- uses: species_scores_complete
SELECT species, motif_id, region_id, score,
       row_number() OVER (PARTITION BY species, motif_id
                          ORDER BY score DESC, md5(concat_ws('|', 666, species, motif_id, region_id)))::INT - 1
           AS rank
FROM species_scores_complete
