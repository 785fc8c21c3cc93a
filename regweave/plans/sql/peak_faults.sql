-- uses: located_names
-- Why a peak name is dropped, or null.
SELECT peak,
       CASE WHEN n.name IS NULL THEN 'malformed'
            WHEN EXISTS (SELECT 1 FROM bed_records b
                         WHERE b.kind = 'blacklist' AND b.chrom = n.chrom
                           AND greatest(b.chrom_start, n.chrom_start) < least(b.chrom_end, n.chrom_end))
            THEN 'blacklisted' END AS reason
FROM (SELECT DISTINCT peak FROM atac_counts) LEFT JOIN located_names n ON n.name = peak
