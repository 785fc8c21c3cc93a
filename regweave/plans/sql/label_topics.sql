-- uses: open_entries
WITH counts AS (
    SELECT sample_id, cell_group AS topic, peak, count(DISTINCT barcode) AS n
    FROM open_entries JOIN cell_annotations USING (sample_id, barcode)
    WHERE cell_group IS NOT NULL
    GROUP BY ALL
), peaks AS (
    SELECT sample_id, peak, topic,
           (coalesce(n, 0) + 0.1::DOUBLE) / (sum(n) OVER in_topic + 0.1::DOUBLE * count(*) OVER in_topic)
               AS weight
    FROM (SELECT DISTINCT sample_id, topic FROM counts)
    JOIN (SELECT DISTINCT sample_id, peak FROM open_entries) USING (sample_id)
    LEFT JOIN counts USING (sample_id, topic, peak)
    WINDOW in_topic AS (PARTITION BY sample_id, topic)
), shares AS (
    SELECT sample_id, peak, topic, weight / sum(weight) OVER of_peak AS share,
           count(*) OVER of_peak AS n_topics
    FROM peaks
    WINDOW of_peak AS (PARTITION BY sample_id, peak)
)
SELECT sample_id, 'peak' AS axis, peak AS item, topic, weight FROM peaks
UNION ALL
SELECT sample_id, 'cell', barcode, topic, (sum(share) + 50 / max(n_topics)) / (count(*) + 50)
FROM open_entries JOIN shares USING (sample_id, peak)
GROUP BY sample_id, barcode, topic
