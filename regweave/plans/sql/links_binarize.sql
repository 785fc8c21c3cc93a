-- uses: region_gene_correlation
WITH links AS (
    SELECT *, rho * rho AS importance, list_sort(list(rho * rho) OVER of_gene) AS ascending,
           row_number() OVER (of_gene ORDER BY rho * rho DESC, peak) AS place
    FROM region_gene_correlation
    WHERE rho IS NOT NULL
    WINDOW of_gene AS (PARTITION BY sample_id, gene)
), rules(family, n) AS (
    VALUES ('q', 80), ('q', 85), ('q', 90), ('q', 95), ('top', 5), ('top', 10), ('top', 15), ('top', 20)
)
SELECT sample_id, gene, peak, family || n AS rule, if(rho > 0, '+', '-') AS link_sign, importance, rho
FROM links, rules
WHERE abs(rho) > 0.05
  AND if(family = 'top', place <= n, importance > ascending[n * (len(ascending) - 1) // 100 + 1])
