SELECT species, motif_id, region_id, score, written_at, file_name
FROM motif_scores
QUALIFY row_number() OVER (PARTITION BY species, motif_id, region_id
                           ORDER BY written_at DESC, score DESC, file_name DESC) = 1
