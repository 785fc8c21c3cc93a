-- uses: topic_top_peaks, open_entries
WITH top AS (
    SELECT sample_id, topic, position, list(barcode) AS cells
    FROM topic_top_peaks JOIN open_entries USING (sample_id, peak)
    WHERE position <= 20
    GROUP BY ALL
)
SELECT a.sample_id, a.topic, max(a.position) AS n_top,
       round(coalesce(sum(ln((len(list_intersect(a.cells, b.cells)) + 1) / len(a.cells)))
                      FILTER (b.position IS NOT NULL), 0), 9) AS coherence
FROM top a LEFT JOIN top b ON a.sample_id = b.sample_id AND a.topic = b.topic AND a.position < b.position
GROUP BY ALL
