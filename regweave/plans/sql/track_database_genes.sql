-- uses: track_overlaps
SELECT *, row_number() OVER (PARTITION BY track_id
                             ORDER BY score DESC, md5(concat_ws('|', 666, track_id, gene)))::INT - 1 AS rank
FROM (SELECT track_id, regexp_replace(region_name, '#\d+$', '') AS gene, max(signal_value) AS score
      FROM track_overlaps WHERE kind = 'gene_regions' GROUP BY ALL)
