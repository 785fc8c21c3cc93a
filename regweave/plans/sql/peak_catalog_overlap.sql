-- uses: located_names
SELECT name AS peak, r.chrom_start, r.chrom_end, r.chrom,
       least(p.chrom_end, r.chrom_end) - greatest(p.chrom_start, r.chrom_start) AS shared,
       shared / (p.chrom_end - p.chrom_start) AS peak_fraction,
       shared / (r.chrom_end - r.chrom_start) AS region_fraction
FROM located_names p
JOIN (SELECT DISTINCT chrom, chrom_start, chrom_end FROM bed_records WHERE kind = 'catalog') r
  ON r.chrom = p.chrom
WHERE name IN (SELECT peak FROM atac_counts) AND shared > 0
