-- The coordinates of every well-formed peak or region name.
SELECT name, piece.chrom, try_cast(piece.first AS BIGINT) AS chrom_start,
       try_cast(piece.last AS BIGINT) AS chrom_end
FROM (
    SELECT name,
           regexp_extract(name, '^([^:]+):(\d{1,18})-(\d{1,18})$', ['chrom', 'first', 'last']) AS piece
    FROM (SELECT peak AS name FROM atac_counts UNION SELECT region_id FROM motif_scores)
)
WHERE chrom_start < chrom_end
