-- uses: track_overlaps
SELECT track_id, region_name, region_size, sum(shared)::BIGINT AS covered,
       sum(signal_value::DOUBLE * shared) AS signal_sum, signal_sum / region_size AS mean_all,
       if(covered = 0, 0, signal_sum / covered) AS mean_covered,
       min(signal_value) AS min_value, max(signal_value) AS max_value
FROM track_overlaps
WHERE kind = 'catalog'
GROUP BY track_id, region_name, region_size
