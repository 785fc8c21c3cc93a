-- uses: atac_entries, peak_faults
SELECT sample_id, peak, barcode, fragments, fragments >= 1 AS is_open
FROM atac_entries JOIN peak_faults USING (peak)
QUALIFY sum(fragments) OVER (PARTITION BY sample_id, barcode) > 0 AND reason IS NULL AND fragments > 0
