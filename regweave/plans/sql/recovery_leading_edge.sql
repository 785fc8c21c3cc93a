-- uses: recovery_curves, recovery_auc
SELECT folder, file_name, motif_id, region_id, rank,
       first(rank) OVER (PARTITION BY folder, file_name, motif_id
                         ORDER BY round(recovery - bar, 9) DESC, rank) AS rank_at_max
FROM recovery_curves JOIN recovery_auc USING (folder, file_name, motif_id)
WHERE nes >= 0.01
QUALIFY rank <= rank_at_max
