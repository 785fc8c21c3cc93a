-- uses: label_topics
SELECT *, least(99, floor(round(100 * (weight - lo) / (hi - lo), 9)))::BIGINT AS bin
FROM (SELECT *, min(weight) OVER in_topic AS lo, max(weight) OVER in_topic AS hi
      FROM label_topics
      WINDOW in_topic AS (PARTITION BY sample_id, axis, topic))
WHERE if(axis = 'peak', hi > lo, hi - lo >= 1e-12)
