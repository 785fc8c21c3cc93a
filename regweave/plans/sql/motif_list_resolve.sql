-- uses: motif_file_lines
WITH entries AS (
    SELECT line_no::INT AS line_no, regexp_replace(line, '(\.cb)?[ \t\r]*$', '') AS entry
    FROM motif_file_lines
    WHERE file_name = 'motifs.lst' AND NOT regexp_matches(line, '^(#|[ \t\r]*$)')
), files AS (
    SELECT motif_id, file_name, count(*) FILTER (line LIKE '>%')::INT AS n_matrices
    FROM motif_file_lines
    WHERE motif_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN n_matrices > 0 THEN 'ok' WHEN n_matrices = 0 THEN 'empty' ELSE 'unknown' END AS status
FROM entries LEFT JOIN files ON file_name = entry || '.cb' OR motif_id = entry
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY file_name != entry || '.cb', file_name) = 1
