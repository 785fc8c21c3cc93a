-- uses: motif_file_lines
WITH lines AS (
    SELECT *, count(*) FILTER (line LIKE '>%') OVER (PARTITION BY file_name ORDER BY line_no) AS matrix_no,
           [if(regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
               try_cast(word AS DOUBLE), NULL)
            FOR word IN regexp_extract_all(line, '[^ \t\r]+')] AS counts
    FROM motif_file_lines
    WHERE file_name LIKE '%.cb' AND motif_id IS NOT NULL
)
SELECT file_name, matrix_no::INT AS matrix_no,
       row_number() OVER (matrix ORDER BY line_no)::INT AS position, motif_id,
       count(*) OVER matrix::INT AS width,
       counts[1] AS count_a, counts[2] AS count_c, counts[3] AS count_g, counts[4] AS count_t
FROM lines
WHERE matrix_no > 0 AND NOT regexp_matches(line, '^([>#]|\s*$)')
WINDOW matrix AS (PARTITION BY file_name, matrix_no)
QUALIFY bool_and(len(counts) = 4 AND len([n FOR n IN counts IF n >= 0 AND isfinite(n)]) = 4) OVER matrix
