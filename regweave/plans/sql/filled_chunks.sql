-- uses: chromosome_sizes
-- Every chunk of every chromosome, with N where the genome has no base.
SELECT chrom, chunk_start,
       rpad(coalesce(bases, ''), least(1000, chrom_size - chunk_start)::INT, 'N') AS bases
FROM (SELECT *, unnest(range(0, chrom_size, 1000)) AS chunk_start FROM chromosome_sizes)
LEFT JOIN genome_chunks USING (chrom, chunk_start)
