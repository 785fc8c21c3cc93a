-- uses: atac_entries, peak_faults
SELECT sample_id, peak, reason, count(*) FILTER (fragments > 0) AS n_cells,
       coalesce(sum(fragments) FILTER (fragments > 0), 0) AS fragments
FROM atac_entries JOIN peak_faults USING (peak)
WHERE reason IS NOT NULL
GROUP BY ALL
