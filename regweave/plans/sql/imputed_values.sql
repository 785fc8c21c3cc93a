-- uses: label_topics
-- Imputed accessibility with its zeros spelled out.
SELECT *, ln(1 + 10000 * imputed::DOUBLE / sum(imputed) OVER (PARTITION BY sample_id, barcode)) AS normalized
FROM (SELECT sample_id, c.item AS barcode, p.item AS peak,
             floor(round(sum(c.weight * p.weight) * 1000000, 6))::INT AS imputed
      FROM label_topics c JOIN label_topics p USING (sample_id, topic)
      WHERE c.axis = 'cell' AND p.axis = 'peak'
      GROUP BY ALL)
