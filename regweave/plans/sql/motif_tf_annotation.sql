SELECT motif_id, tf, kind, min(similarity_q) AS best_q, max(orth_identity) AS best_identity
FROM motif_annotations
WHERE kind IN ('Direct_annot', 'Orthology_annot') AND tf IS NOT NULL
  AND similarity_q <= 0.001 AND orth_identity >= 0 AND NOT isnan(orth_identity)
GROUP BY ALL
