SELECT folder, file_name, chrom, chrom_start, chrom_end FROM bed_records WHERE kind = 'region_set'
