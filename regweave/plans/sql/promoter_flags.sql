-- uses: home_regions, tss_table
SELECT region_id, count(DISTINCT tss) AS n_sites, count(tss) > 0 AS is_promoter
FROM home_regions r
LEFT JOIN tss_table t ON t.chrom = r.chrom AND tss - 1000 < r.chrom_end AND tss + 1000 >= r.chrom_start
GROUP BY ALL
