-- uses: rna_preprocess, atac_matrix_clean
-- Ten subsamples of each sample's paired cells, and as number 0 all of them, each under a new id.
WITH shuffled AS (
    SELECT sample_id AS origin, k, barcode, count(*) OVER (PARTITION BY sample_id, k) AS n,
           row_number() OVER (PARTITION BY sample_id, k
                              ORDER BY md5('666|' || k || '|' || barcode)) AS place
    FROM (SELECT sample_id, barcode FROM rna_preprocess
          INTERSECT SELECT sample_id, barcode FROM atac_matrix_clean), range(11) numbers(k)
)
SELECT dense_rank() OVER (ORDER BY origin, k) AS sample_id, barcode, origin, k
FROM shuffled WHERE k = 0 OR place <= (7 * n + 9) // 10
