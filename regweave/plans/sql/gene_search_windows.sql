-- uses: tss_table, chromosome_sizes
WITH bodies AS (
    SELECT gene, chrom, strand, tss, least(chrom_start, tss - 10) AS body_start,
           greatest(chrom_end, tss + 11) AS body_end
    FROM tss_table
    WHERE gene IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gene ORDER BY chrom_end - chrom_start DESC, transcript_id) = 1
), gaps AS (
    SELECT *,
           body_start - max(body_end) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS left_gap,
           lead(body_start) OVER along - body_end AS right_gap
    FROM bodies
    WINDOW along AS (PARTITION BY chrom ORDER BY body_start, body_end, gene)
)
SELECT gene, chrom, strand, tss,
       greatest(0, body_start - least(5000, greatest(1000, coalesce(left_gap, 5000)))) AS window_start,
       least(chrom_size, body_end + least(5000, greatest(1000, coalesce(right_gap, 5000)))) AS window_end
FROM gaps JOIN chromosome_sizes USING (chrom)
