-- uses: track_database_build, bed_validate
WITH members AS (
    SELECT DISTINCT s.folder, s.file_name, r.region_name
    FROM bed_records s JOIN bed_validate r ON r.chrom = s.chrom
    WHERE s.kind = 'region_set' AND s.chrom_start < s.chrom_end AND r.kind = 'catalog' AND status = 'ok'
      AND 5 * (least(s.chrom_end, r.chrom_end) - greatest(s.chrom_start, r.chrom_start))
          >= least(s.chrom_end - s.chrom_start, r.chrom_end - r.chrom_start)
), areas AS (
    SELECT folder, file_name, track_id, count(*) AS n_members,
           sum(greatest(cutoff - rank, 0)) / sum(cutoff) AS auc
    FROM members
    JOIN (SELECT *, (max(rank) OVER () + 100) // 100 AS cutoff FROM track_database_build)
         USING (region_name)
    GROUP BY ALL
)
SELECT *, round((auc - avg(auc) OVER in_set) / stddev_pop(auc) OVER in_set, 9) AS nes
FROM areas
WINDOW in_set AS (PARTITION BY folder, file_name)
QUALIFY min(auc) OVER in_set < max(auc) OVER in_set AND nes >= 0.01
