-- uses: label_topics, located_names
SELECT sample_id, topic, item AS peak,
       row_number() OVER (PARTITION BY sample_id, topic ORDER BY weight DESC, item)::INT AS position,
       weight, chrom, chrom_start, chrom_end
FROM label_topics JOIN located_names ON name = item
WHERE axis = 'peak'
QUALIFY position <= 3000
