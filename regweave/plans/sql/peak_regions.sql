-- uses: located_names, home_regions
SELECT name AS peak, region_id
FROM located_names p
JOIN home_regions r ON r.chrom = p.chrom AND r.chrom_start < p.chrom_end AND p.chrom_start < r.chrom_end
