-- uses: rna_preprocess, atac_matrix_clean
SELECT *
FROM (SELECT sample_id, barcode, count(*) AS n_genes, sum(expr_value) AS rna_total
      FROM rna_preprocess GROUP BY ALL)
JOIN (SELECT sample_id, barcode, count(*) AS n_peaks, sum(fragments) AS atac_total
      FROM atac_matrix_clean GROUP BY ALL) USING (sample_id, barcode)
