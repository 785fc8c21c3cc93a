-- uses: paired_values, motif_tf_annotation
SELECT sample_id, t.feature AS tf, g.feature AS gene, count(*) AS n_cells,
       if(min(t.value) < max(t.value) AND min(g.value) < max(g.value),
          round(corr(t.value, g.value), 9), NULL) AS rho
FROM paired_values t JOIN paired_values g USING (sample_id, barcode, modality)
WHERE modality = 'RNA' AND t.feature != g.feature AND t.feature IN (SELECT tf FROM motif_tf_annotation)
GROUP BY ALL
