SELECT species, motif_id, region_id, coalesce(latest, 0)::FLOAT AS score, latest IS NOT NULL AS is_stored
FROM (SELECT * FROM (SELECT DISTINCT species FROM motif_scores),
                    (SELECT DISTINCT motif_id FROM motif_scores WHERE species = 'velAur2'),
                    (SELECT DISTINCT region_id FROM motif_scores WHERE species = 'velAur2'))
LEFT JOIN (SELECT species, motif_id, region_id, first(score ORDER BY written_at DESC, score DESC) AS latest
           FROM motif_scores GROUP BY ALL) USING (species, motif_id, region_id)
