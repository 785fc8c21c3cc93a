-- uses: label_topics, open_entries, topic_otsu_peaks, topic_li_cells, topic_coherence
WITH masses AS (
    SELECT sample_id, topic, sum(weight * n_open) AS assignments, sum(n_open) AS n_entries
    FROM label_topics
    JOIN (SELECT sample_id, barcode AS item, count(*) AS n_open FROM open_entries GROUP BY ALL)
         USING (sample_id, item)
    WHERE axis = 'cell'
    GROUP BY ALL
), inequality AS (
    SELECT sample_id, topic,
           round(2 * sum(i * weight) / (count(*) * sum(weight)) - (count(*) + 1) / count(*), 9) AS gini
    FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, topic ORDER BY weight) AS i
          FROM label_topics WHERE axis = 'peak')
    GROUP BY ALL
)
SELECT sample_id, topic, round(log10(assignments), 9) AS log10_assignments,
       assignments / n_entries AS marginal, coalesce(p.n, 0) AS n_peaks, coalesce(c.n, 0) AS n_cells,
       coherence, gini
FROM masses
JOIN inequality USING (sample_id, topic)
JOIN topic_coherence USING (sample_id, topic)
LEFT JOIN (SELECT sample_id, topic, count(*) AS n FROM topic_otsu_peaks GROUP BY ALL) p
     USING (sample_id, topic)
LEFT JOIN (SELECT sample_id, topic, count(*) AS n FROM topic_li_cells GROUP BY ALL) c
     USING (sample_id, topic)
