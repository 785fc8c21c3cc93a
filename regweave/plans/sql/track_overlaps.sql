-- uses: bed_validate
-- Every track with every valid named region, and with each run that shares bases with it.
SELECT t.track_id, kind, region_name, chrom_end - chrom_start AS region_size,
       coalesce(signal_value, 0)::FLOAT AS signal_value,
       if(run_start IS NULL, 0, least(chrom_end, run_end) - greatest(chrom_start, run_start)) AS shared
FROM (SELECT DISTINCT track_id FROM track_signal) t
JOIN bed_validate b ON status = 'ok' AND kind IN ('catalog', 'gene_regions')
LEFT JOIN track_signal s
  ON s.track_id = t.track_id AND s.chrom = b.chrom AND run_start < chrom_end AND chrom_start < run_end
