WITH latest AS (
    SELECT file_name LIKE 'rescore%' AS is_update, species, motif_id, region_id,
           first(score ORDER BY written_at DESC, score DESC) AS score
    FROM motif_scores GROUP BY ALL
), base AS (
    SELECT * FROM latest WHERE NOT is_update
), accepted AS (
    SELECT * FROM latest
    WHERE is_update AND species IN (SELECT species FROM base)
      AND motif_id IN (SELECT motif_id FROM base) AND region_id IN (SELECT region_id FROM base)
)
SELECT species, motif_id, region_id, coalesce(a.score, b.score) AS score, b.score AS old_score,
       CASE WHEN a.score IS NULL THEN 'kept' WHEN b.score IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM base b FULL JOIN accepted a USING (species, motif_id, region_id)
