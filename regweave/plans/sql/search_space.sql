-- uses: paired_features, gene_search_windows, located_names
SELECT g.sample_id, gene, name AS peak,
       CASE WHEN chrom_start > tss THEN chrom_start - tss
            WHEN chrom_end <= tss THEN -(tss - (chrom_end - 1))
            ELSE 0 END * if(strand = '+', 1, -1) AS distance
FROM gene_search_windows w
JOIN located_names n ON n.chrom = w.chrom
     AND greatest(chrom_start, window_start) < least(chrom_end, window_end)
JOIN paired_features g ON g.modality = 'RNA' AND g.feature = gene
JOIN paired_features p ON p.modality = 'ATAC' AND p.feature = name AND p.sample_id = g.sample_id
