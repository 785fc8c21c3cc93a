-- uses: region_set_mapping, promoter_flags
WITH foreground AS (
    SELECT folder, file_name, region_id, is_promoter
    FROM region_set_mapping JOIN promoter_flags USING (region_id)
), candidates AS (
    SELECT *, md5(concat_ws('|', 666, folder, file_name, region_id)) AS lot
    FROM (SELECT folder, file_name, count(*) AS n_own, count(*) FILTER (is_promoter) AS n_promoters
          FROM foreground GROUP BY ALL)
    JOIN (SELECT DISTINCT folder, region_id, is_promoter FROM foreground) USING (folder)
    ANTI JOIN foreground USING (folder, file_name, region_id)
), drawn AS (
    SELECT *, least(500, count(*) OVER (PARTITION BY folder, file_name)) AS n,
           n * n_promoters // n_own AS p,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY lot) AS overall,
           row_number() OVER (PARTITION BY folder, file_name, is_promoter ORDER BY lot) AS in_kind
    FROM candidates
)
SELECT folder, file_name, 'plain' AS mode, region_id, is_promoter FROM drawn WHERE overall <= n
UNION ALL
SELECT folder, file_name, 'balanced', region_id, is_promoter
FROM drawn
WHERE in_kind <= if(is_promoter, p, n - p)
