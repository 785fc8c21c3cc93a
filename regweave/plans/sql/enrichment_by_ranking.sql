-- uses: recovery_auc, recovery_leading_edge, motif_tf_annotation
SELECT folder, file_name, motif_id, auc, nes, rank_at_max, coalesce(n, 0) AS n_hits,
       coalesce(direct, []) AS direct_tfs, coalesce(orthology, []) AS orthology_tfs
FROM recovery_auc
LEFT JOIN (SELECT folder, file_name, motif_id, rank_at_max, count(*) AS n
           FROM recovery_leading_edge GROUP BY ALL) USING (folder, file_name, motif_id)
LEFT JOIN (SELECT motif_id, list(tf ORDER BY tf) FILTER (kind = 'Direct_annot') AS direct,
                  list(tf ORDER BY tf) FILTER (kind = 'Orthology_annot') AS orthology
           FROM motif_tf_annotation GROUP BY ALL) USING (motif_id)
WHERE nes >= 0.01
