WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id, gene ORDER BY line_no) - 1 AS repeat_no,
           count(*) OVER (PARTITION BY sample_id) AS n_lines
    FROM (SELECT DISTINCT sample_id, line_no, gene FROM rna_counts WHERE gene IS NOT NULL)
), free_names AS (
    SELECT sample_id, gene, gene || '-' || suffix AS free_name,
           row_number() OVER (PARTITION BY sample_id, gene ORDER BY suffix) AS repeat_no
    FROM (SELECT sample_id, gene, unnest(range(1, n_lines + 1)) AS suffix
          FROM lines WHERE repeat_no = 1) tried
    WHERE NOT EXISTS (SELECT 1 FROM lines l
                      WHERE l.sample_id = tried.sample_id AND l.gene = tried.gene || '-' || suffix)
)
SELECT DISTINCT sample_id, barcode, coalesce(free_name, r.gene) AS gene, r.gene AS original_gene,
       expr_value, 'RNA' AS modality
FROM rna_counts r
JOIN lines USING (sample_id, line_no, gene)
LEFT JOIN free_names USING (sample_id, gene, repeat_no)
WHERE isfinite(expr_value) AND expr_value != 0
