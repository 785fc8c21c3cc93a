-- uses: track_region_stats
SELECT track_id, region_name, max_value AS score,
       row_number() OVER (PARTITION BY track_id
                          ORDER BY max_value DESC, md5(concat_ws('|', 666, track_id, region_name)))::INT - 1
           AS rank
FROM track_region_stats
