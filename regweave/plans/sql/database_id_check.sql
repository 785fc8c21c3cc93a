WITH ids AS (
    SELECT species, 'motifs' AS axis, motif_id AS id FROM motif_scores
    UNION SELECT species, 'regions', region_id FROM motif_scores
), home AS (
    SELECT axis, id, true AS at_home FROM ids WHERE species = 'velAur2'
), counts AS (
    SELECT species, axis, count(*) AS n_ids, count(*) - count(at_home) AS n_extra,
           coalesce(max(n_home), 0) - count(at_home) AS n_missing,
           min(id) FILTER (at_home IS NULL) AS first_extra
    FROM ids
    LEFT JOIN home USING (axis, id)
    LEFT JOIN (SELECT axis, count(*) AS n_home FROM home GROUP BY ALL) USING (axis)
    GROUP BY ALL
)
SELECT * EXCLUDE (first_extra), n_extra = 0 AS is_subset, n_missing = 0 AS is_superset,
       is_subset AND is_superset AS is_equal, first_extra
FROM counts
