-- uses: all_regulons, paired_values
WITH members AS (
    SELECT sample_id, regulon, is_extended, 'RNA' AS modality, gene AS feature FROM all_regulons
    UNION SELECT sample_id, regulon, is_extended, 'ATAC', peak FROM all_regulons
), ranks AS (
    SELECT *, greatest(1, (count(*) OVER in_cell + 10) // 20) AS cutoff,
           row_number() OVER (in_cell ORDER BY value DESC, md5(concat_ws('|', 666, barcode, feature))) - 1
               AS rank
    FROM paired_values
    WINDOW in_cell AS (PARTITION BY sample_id, barcode, modality)
)
SELECT modality, sample_id, barcode, regulon, is_extended,
       sum(greatest(cutoff - rank, 0)) / sum(cutoff) AS auc
FROM ranks JOIN members USING (sample_id, modality, feature)
GROUP BY ALL
