-- uses: motif_list_resolve
WITH motifs AS (
    SELECT motif_id AS feature_id, max(n_matrices) AS n_matrices
    FROM motif_list_resolve WHERE status = 'ok' GROUP BY ALL
), dealt AS (
    SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY n_matrices DESC, feature_id)::INT AS position
    FROM (SELECT 'motifs' AS list_name, * FROM motifs
          UNION SELECT 'clusters', * FROM motifs WHERE n_matrices BETWEEN 5 AND 1000
          UNION SELECT 'tracks', track_id, NULL FROM track_signal)
)
SELECT *, (position - 1) % 10 + 1 AS shard,
       printf('.part_%04d_of_0010', shard)
       || if(list_name = 'clusters', '.min_5_to_max_1000_motifs', '') AS suffix
FROM dealt
