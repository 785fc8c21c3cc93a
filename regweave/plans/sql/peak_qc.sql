-- uses: atac_matrix_clean, located_names
SELECT sample_id, peak, chrom_end - chrom_start AS width, sum(fragments) AS fragments,
       count(*) FILTER (is_open) AS n_open, count(*) FILTER (is_open) / max(n_cells) AS open_share
FROM atac_matrix_clean
JOIN (SELECT sample_id, count(DISTINCT barcode) AS n_cells FROM atac_matrix_clean GROUP BY ALL)
     USING (sample_id)
JOIN located_names ON name = peak
GROUP BY ALL
