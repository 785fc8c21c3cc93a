SELECT chrom, max(chrom_end) AS chrom_size FROM bed_records WHERE kind = 'chromsizes' GROUP BY chrom
