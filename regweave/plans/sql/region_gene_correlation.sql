-- uses: paired_values, search_space
WITH ranks AS (
    SELECT *, rank() OVER (PARTITION BY sample_id, modality, feature ORDER BY value)
              + (count(*) OVER (PARTITION BY sample_id, modality, feature, value) - 1) / 2 AS rank
    FROM paired_values
)
SELECT s.*, count(*) AS n_cells,
       if(min(p.rank) < max(p.rank) AND min(g.rank) < max(g.rank),
          round(corr(p.rank, g.rank), 9), NULL) AS rho
FROM search_space s
JOIN ranks p ON p.sample_id = s.sample_id AND p.modality = 'ATAC' AND p.feature = peak
JOIN ranks g ON g.sample_id = s.sample_id AND g.modality = 'RNA' AND g.feature = gene
     AND g.barcode = p.barcode
GROUP BY ALL
