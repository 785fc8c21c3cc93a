SELECT *,
       EXISTS (SELECT 1 FROM atac_counts a
               WHERE a.sample_id = c.sample_id AND a.barcode = c.barcode) AS matched_before,
       EXISTS (SELECT 1 FROM atac_counts a
               WHERE a.sample_id = c.sample_id AND a.barcode = c.new_barcode) AS matched_after,
       count(*) OVER (PARTITION BY sample_id, new_barcode) > 1 AS collides
FROM (SELECT DISTINCT sample_id, barcode, regexp_replace(barcode, '\.(\d+)$', '-\1') AS new_barcode
      FROM rna_counts) c
