-- uses: region_sets, home_regions
SELECT folder, file_name, region_id,
       max((least(s.chrom_end, r.chrom_end) - greatest(s.chrom_start, r.chrom_start))
           / least(s.chrom_end - s.chrom_start, r.chrom_end - r.chrom_start)) AS best_fraction,
       best_fraction >= 0.2 AS for_ranking
FROM region_sets s
JOIN home_regions r ON r.chrom = s.chrom AND r.chrom_start < s.chrom_end AND s.chrom_start < r.chrom_end
WHERE s.chrom_start < s.chrom_end
GROUP BY folder, file_name, region_id
HAVING best_fraction >= 0.1
