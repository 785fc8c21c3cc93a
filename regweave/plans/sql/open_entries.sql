-- uses: atac_matrix_clean
SELECT sample_id, barcode, peak FROM atac_matrix_clean WHERE is_open
