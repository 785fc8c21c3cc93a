-- uses: topic_bins
WITH cuts AS (
    SELECT sample_id, topic, k, count(*) FILTER (bin < k) AS n_below,
           sum(weight) FILTER (bin < k) * ln(avg(weight) FILTER (bin < k))
           + sum(weight) FILTER (bin >= k) * ln(avg(weight) FILTER (bin >= k)) AS merit
    FROM topic_bins, range(1, 100) tried(k)
    WHERE axis = 'cell'
    GROUP BY ALL
), best AS (
    SELECT sample_id, topic, first(k ORDER BY merit DESC, k) AS k
    FROM (SELECT sample_id, topic, n_below, min(k) AS k, max(merit) AS merit FROM cuts GROUP BY ALL)
    GROUP BY ALL
)
SELECT sample_id, topic, item AS barcode, weight, lo + k * (hi - lo) / 100 AS threshold
FROM topic_bins JOIN best USING (sample_id, topic)
WHERE axis = 'cell' AND bin >= k
