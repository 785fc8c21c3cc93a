WITH files AS (
    SELECT file_name, string_split(file_name, '.') AS pieces, count(DISTINCT motif_id) AS n_motifs,
           count(DISTINCT region_id) AS n_regions, count(*) AS n_entries
    FROM motif_scores GROUP BY ALL
), valid AS (
    SELECT file_name, array_to_string(pieces[:-4], '.') AS prefix,
           split_part(lower(pieces[-3]), '_', 1) AS column_kind,
           split_part(lower(pieces[-3]), '_', 3) AS row_kind, lower(pieces[-2]) AS measure,
           try_cast(regexp_extract(prefix, '\.part_(\d{1,9})_of_(\d{1,9})(\D|$)', 1) AS INT) AS shard,
           try_cast(regexp_extract(prefix, '\.part_(\d{1,9})_of_(\d{1,9})(\D|$)', 2) AS INT) AS n_shards
    FROM files
    WHERE len(pieces) >= 4 AND measure IN ('scores', 'rankings') AND regexp_full_match(
        lower(pieces[-3]), '(motifs|tracks)_vs_(regions|genes)|(regions|genes)_vs_(motifs|tracks)')
)
SELECT file_name, measure IS NOT NULL AS is_valid, prefix, column_kind, row_kind, measure, shard,
       n_shards, n_motifs, n_regions, n_entries, if(n_regions <= 32768, 16, 32) AS rank_bits
FROM files LEFT JOIN valid USING (file_name)
