-- uses: recovery_leading_edge, contrast_motif_hits, motif_tf_annotation, peak_regions, paired_features
SELECT p.sample_id, tf, kind = 'Orthology_annot' AS is_extended, peak,
       count(DISTINCT motif_id)::INT AS n_motifs
FROM (SELECT motif_id, region_id FROM recovery_leading_edge
      UNION SELECT motif_id, region_id FROM contrast_motif_hits)
JOIN motif_tf_annotation USING (motif_id)
JOIN peak_regions USING (region_id)
JOIN paired_features p ON p.modality = 'ATAC' AND p.feature = peak
JOIN paired_features g ON g.modality = 'RNA' AND g.feature = tf AND g.sample_id = p.sample_id
GROUP BY ALL
