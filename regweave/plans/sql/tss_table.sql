-- uses: chromosome_sizes
SELECT transcript_id, gene, chrom, tx_start - 1 AS chrom_start, tx_end AS chrom_end,
       if(g.strand = 1, '+', '-') AS strand, if(g.strand = 1, tx_start - 1, tx_end - 1) AS tss, biotype
FROM gene_annotations g JOIN chromosome_sizes ON chrom = if(seq_name = 'MT', 'chrM', 'chr' || seq_name)
