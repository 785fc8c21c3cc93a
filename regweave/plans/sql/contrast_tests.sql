-- uses: contrast_background, region_set_mapping, species_scores_complete
WITH regions AS (
    SELECT folder, file_name, mode, region_id, false AS is_fg FROM contrast_background
    UNION ALL
    SELECT folder, file_name, mode, region_id, true
    FROM region_set_mapping
    JOIN (SELECT DISTINCT folder, file_name, mode FROM contrast_background) USING (folder, file_name)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY folder, file_name, mode, motif_id, score) AS tied,
           rank() OVER (PARTITION BY folder, file_name, mode, motif_id ORDER BY score) AS lowest_rank
    FROM regions JOIN species_scores_complete USING (region_id)
    WHERE species = 'velAur2'
), tests AS (
    SELECT folder, file_name, mode, motif_id,
           count(*) FILTER (is_fg) AS n_fg, count(*) FILTER (NOT is_fg) AS n_bg,
           avg(score::DOUBLE) FILTER (is_fg) AS mean_fg, avg(score::DOUBLE) FILTER (NOT is_fg) AS mean_bg,
           log2((mean_fg + 1e-12) / (mean_bg + 1e-12)) AS log2fc,
           if(min(score) = max(score), 0,
              (sum(lowest_rank + (tied - 1) / 2) FILTER (is_fg) - n_fg * (count(*) + 1) / 2)
              / sqrt(n_fg * n_bg / 12
                     * (count(*) + 1 - sum(tied * tied - 1) / (count(*) * (count(*) - 1))))) AS z
    FROM ranked
    GROUP BY folder, file_name, mode, motif_id
), tails AS (
    -- Twice the normal density, integrated from |z| to |z| + 10 by Simpson's rule.
    SELECT *, sqrt(2 / pi()) / 3000 * list_sum([
               if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-(abs(z) + i / 1000) * (abs(z) + i / 1000) / 2)
               FOR i IN range(10000)]) AS p_value
    FROM tests
)
SELECT * EXCLUDE (scaled),
       least(1, min(scaled) OVER (PARTITION BY folder, file_name, mode ORDER BY p_value DESC)) AS adjusted_p
FROM (SELECT *, p_value * count(*) OVER family / row_number() OVER (family ORDER BY p_value) AS scaled
      FROM tails
      WINDOW family AS (PARTITION BY folder, file_name, mode))
