-- uses: rna_preprocess, atac_matrix_clean
SELECT sample_id, barcode, modality, gene AS feature, expr_value AS value FROM rna_preprocess
UNION ALL
SELECT sample_id, barcode, 'ATAC', peak, fragments FROM atac_matrix_clean
