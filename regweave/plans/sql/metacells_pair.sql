-- uses: both_matrices
WITH cells AS (
    SELECT *, ((row_number() OVER (PARTITION BY sample_id, cell_group, modality
                                   ORDER BY md5('666|' || barcode)) - 1) // 10)::INT AS metacell
    FROM (SELECT DISTINCT sample_id, barcode, modality, cell_group
          FROM both_matrices JOIN cell_annotations USING (sample_id, barcode)
          WHERE cell_group IS NOT NULL)
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id, cell_group, metacell, modality)::INT AS n_cells
    FROM cells
    QUALIFY count(DISTINCT modality) OVER (PARTITION BY sample_id, cell_group, metacell) = 2
)
SELECT sample_id, cell_group, metacell, modality, feature, n_cells,
       sum(value) / max(n_cells) AS mean_value
FROM both_matrices JOIN kept USING (sample_id, barcode, modality)
GROUP BY ALL
