-- uses: chromosome_sizes, filled_chunks
SELECT folder, file_name,
       coalesce(nullif(region_name, ''), chrom || ':' || chrom_start || '-' || chrom_end) AS record_name,
       chrom, chrom_start, chrom_end,
       greatest(0, 1000 - chrom_start)::INT AS left_n,
       greatest(0, chrom_end + 1000 - chrom_size)::INT AS right_n,
       substr(repeat('N', 1000) || around || repeat('N', 1000),
              chrom_start - first_base + 1, chrom_end - chrom_start + 2000) AS sequence
FROM bed_records b JOIN chromosome_sizes USING (chrom), LATERAL (
    SELECT min(chunk_start) AS first_base, string_agg(bases, '' ORDER BY chunk_start) AS around
    FROM filled_chunks c
    WHERE c.chrom = b.chrom AND chunk_start > chrom_start - 2000 AND chunk_start < chrom_end + 1000
)
WHERE kind IN ('catalog', 'gene_regions')
  AND 0 <= chrom_start AND chrom_start < chrom_end AND chrom_end <= chrom_size
