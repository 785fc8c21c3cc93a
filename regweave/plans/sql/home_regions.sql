-- uses: located_names
SELECT name AS region_id, chrom, chrom_start, chrom_end
FROM located_names
WHERE name IN (SELECT region_id FROM motif_scores WHERE species = 'velAur2')
