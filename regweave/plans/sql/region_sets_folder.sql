SELECT folder, file_name,
       row_number() OVER (PARTITION BY folder, file_name ORDER BY chrom, chrom_start, chrom_end) AS line_no,
       chrom, chrom_start, chrom_end
FROM (SELECT DISTINCT * EXCLUDE (region_name) FROM bed_records)
WHERE kind = 'region_set' AND 0 <= chrom_start AND chrom_start < chrom_end
