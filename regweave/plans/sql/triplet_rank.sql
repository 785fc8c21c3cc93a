-- uses: regulons_direct, home_rankings, motif_tf_annotation, peak_regions
WITH motif_ranks AS (
    SELECT tf, peak, min(rank) AS motif_rank
    FROM home_rankings JOIN motif_tf_annotation USING (motif_id) JOIN peak_regions USING (region_id)
    WHERE kind = 'Direct_annot'
    GROUP BY ALL
), places AS (
    SELECT *, count(*) OVER in_sample AS n,
           list_sort([rank() OVER (in_sample ORDER BY tf_importance DESC),
                      rank() OVER (in_sample ORDER BY link_importance DESC),
                      rank() OVER (in_sample ORDER BY motif_rank)])::HUGEINT[] AS sorted
    FROM regulons_direct JOIN motif_ranks USING (tf, peak)
    WINDOW in_sample AS (PARTITION BY sample_id)
)
SELECT sample_id, tf, peak, gene, motif_rank, fused / pow(n, 3) AS combined_ratio,
       rank() OVER (PARTITION BY sample_id ORDER BY fused) - 1 AS triplet_rank
FROM (SELECT *, sorted[1] AS a, sorted[2] AS b, sorted[3] AS c,
             6 * a * b * c - 3 * a * b * b - 3 * a * a * c + a * a * a AS fused
      FROM places)
