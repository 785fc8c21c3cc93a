-- uses: atac_matrix_clean
WITH cells AS (
    SELECT DISTINCT sample_id, barcode, cell_group AS own_group
    FROM atac_matrix_clean JOIN cell_annotations USING (sample_id, barcode)
    WHERE cell_group IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id, peak, value) AS tied,
           rank() OVER (PARTITION BY sample_id, peak ORDER BY value) AS lowest_rank
    FROM (SELECT sample_id, peak, own_group, coalesce(fragments, 0) AS value
          FROM cells
          JOIN (SELECT DISTINCT sample_id, peak FROM atac_matrix_clean) USING (sample_id)
          LEFT JOIN atac_matrix_clean USING (sample_id, peak, barcode))
), tests AS (
    SELECT sample_id, cell_group, peak,
           count(*) FILTER (is_fg) AS n_fg, count(*) FILTER (NOT is_fg) AS n_bg,
           avg(value) FILTER (is_fg) AS mean_fg, avg(value) FILTER (NOT is_fg) AS mean_bg,
           round(log2((mean_fg + 1e-12) / (mean_bg + 1e-12)), 9) AS log2fc,
           if(min(value) = max(value), 0,
              (sum(lowest_rank + (tied - 1) / 2) FILTER (is_fg) - n_fg * (count(*) + 1) / 2)
              / sqrt(n_fg * n_bg / 12
                     * (count(*) + 1 - sum(tied * tied - 1) / (count(*) * (count(*) - 1))))) AS z
    FROM (SELECT *, own_group = cell_group AS is_fg
          FROM ranked
          JOIN (SELECT DISTINCT sample_id, own_group AS cell_group FROM cells) USING (sample_id))
    GROUP BY sample_id, cell_group, peak
    HAVING n_bg > 0
), tails AS (
    -- Twice the normal density, integrated from |z| to |z| + 10 by Simpson's rule.
    SELECT z, sqrt(2 / pi()) / 3000 * list_sum([
               if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-(abs(z) + i / 1000) * (abs(z) + i / 1000) / 2)
               FOR i IN range(10000)]) AS p_value
    FROM (SELECT DISTINCT z FROM tests)
)
SELECT * EXCLUDE (scaled) REPLACE (round(z, 9) AS z),
       least(1, min(scaled) OVER (PARTITION BY sample_id, cell_group ORDER BY p_value DESC)) AS adjusted_p,
       adjusted_p <= 0.05 AND log2fc >= 1 AS is_differential
FROM (SELECT *, p_value * count(*) OVER family / row_number() OVER (family ORDER BY p_value) AS scaled
      FROM tests JOIN tails USING (z)
      WINDOW family AS (PARTITION BY sample_id, cell_group))
