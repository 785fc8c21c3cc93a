-- uses: atac_entries, atac_matrix_clean
SELECT sample_id, barcode, count(*) - count(number) AS n_unreadable,
       sum(e.fragments) AS raw_total, sum(e.fragments) > 0 AS is_covered,
       coalesce(sum(c.fragments), 0) AS clean_total, count(*) FILTER (is_open) AS n_open
FROM atac_entries e LEFT JOIN atac_matrix_clean c USING (sample_id, peak, barcode)
GROUP BY ALL
