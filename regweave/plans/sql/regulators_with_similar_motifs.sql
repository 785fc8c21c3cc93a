-- uses: recovery_leading_edge, contrast_motif_hits
SELECT folder, file_name, tf, kind != 'Direct_annot' AS is_extended, region_id,
       list_sort(list(DISTINCT motif_id)) AS motif_ids, list_sort(list(DISTINCT kind)) AS kinds,
       bool_or(is_ranked) AS by_ranking, bool_or(NOT is_ranked) AS by_contrast
FROM (SELECT folder, file_name, motif_id, region_id, true AS is_ranked FROM recovery_leading_edge
      UNION ALL SELECT folder, file_name, motif_id, region_id, false FROM contrast_motif_hits)
JOIN motif_annotations USING (motif_id)
WHERE kind IN ('Direct_annot', 'Orthology_annot', 'Motif_similarity_annot') AND tf IS NOT NULL
  AND similarity_q <= 0.001 AND orth_identity >= 0 AND NOT isnan(orth_identity)
GROUP BY ALL
