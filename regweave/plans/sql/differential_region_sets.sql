-- uses: differential_peaks, located_names
SELECT sample_id::VARCHAR AS folder, cell_group AS file_name, chrom, chrom_start, chrom_end
FROM differential_peaks JOIN located_names ON name = peak
WHERE is_differential
