-- uses: candidate_triplets, module_enrichment
SELECT *, link_importance * abs(link_rho) AS importance_x_abs_rho,
       count(DISTINCT gene) OVER in_regulon::INT AS n_genes,
       count(DISTINCT peak) OVER in_regulon::INT AS n_peaks
FROM (SELECT DISTINCT is_extended, sample_id, tf, peak, gene,
             tf || if(is_extended, '_extended_', '_direct_') || tf_sign || '/' || link_sign AS regulon,
             tf_importance, tf_rho, link_importance, link_rho
      FROM candidate_triplets
      JOIN module_enrichment USING (sample_id, is_extended, rule, tf, tf_sign, link_sign)
      WHERE list_contains(leading_edge, gene))
WINDOW in_regulon AS (PARTITION BY sample_id, regulon)
QUALIFY n_genes >= 3
