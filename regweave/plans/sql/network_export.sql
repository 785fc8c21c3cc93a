-- uses: regulons_direct
SELECT sample_id, coalesce(least_type, 'unknown') AS cell_type, tf AS source, gene AS target,
       link_importance * abs(link_rho) AS score
FROM regulons_direct
LEFT JOIN (SELECT sample_id, min(cell_type) AS least_type FROM cell_annotations GROUP BY ALL)
     USING (sample_id)
