-- uses: atac_entries
SELECT sample_id, barcode, count(*) AS n_entries, sum(fragments) AS raw_total,
       count(*) FILTER (fragments >= 1) AS n_open, sum(fragments) > 0 AS is_covered,
       max(loaded_at) AS last_loaded_at
FROM atac_entries
GROUP BY ALL
