-- uses: enrichment_by_contrast_balanced, region_set_mapping, species_scores_complete
SELECT folder, file_name, motif_id, region_id, score
FROM enrichment_by_contrast_balanced
JOIN region_set_mapping USING (folder, file_name)
JOIN species_scores_complete USING (motif_id, region_id)
WHERE species = 'velAur2' AND score > 1
