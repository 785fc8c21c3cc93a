-- uses: chromosome_sizes
SELECT b.*,
       CASE WHEN chrom_start < 0 OR chrom_start >= chrom_end THEN 'bad_interval'
            WHEN chrom_size IS NULL THEN 'unknown_chrom'
            WHEN chrom_end > chrom_size THEN 'past_end'
            WHEN kind IN ('catalog', 'gene_regions') AND coalesce(region_name, '') = '' THEN 'no_name'
            WHEN kind = 'catalog' AND sum(n_copies) OVER (PARTITION BY kind, region_name) > 1
                 THEN 'repeated_name'
            ELSE 'ok' END AS status
FROM (SELECT *, count(*) AS n_copies FROM bed_records GROUP BY ALL) b
LEFT JOIN chromosome_sizes s ON s.chrom = b.chrom
