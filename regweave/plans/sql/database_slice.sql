-- uses: home_rankings, motif_tf_annotation, promoter_flags
SELECT 'by_motif' AS request, motif_id, region_id, score, rank
FROM home_rankings
WHERE motif_id IN (SELECT motif_id FROM motif_tf_annotation WHERE kind = 'Direct_annot')
UNION ALL
SELECT 'by_region', motif_id, region_id, score, rank
FROM home_rankings
WHERE region_id IN (SELECT region_id FROM promoter_flags WHERE is_promoter)
