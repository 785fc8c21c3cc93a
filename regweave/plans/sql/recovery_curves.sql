-- uses: region_set_mapping, home_rankings
WITH early AS (
    SELECT folder, file_name, motif_id, region_id, rank
    FROM region_set_mapping JOIN home_rankings USING (region_id)
    WHERE for_ranking AND 100 * rank <= 3 * n_regions
), curves AS (
    SELECT *, count(region_id) OVER (PARTITION BY folder, file_name, motif_id ORDER BY rank) AS recovery
    FROM (SELECT * FROM (SELECT DISTINCT folder, file_name, rank FROM early),
                        (SELECT DISTINCT motif_id FROM home_rankings))
    LEFT JOIN early USING (folder, file_name, motif_id, rank)
)
SELECT folder, file_name, motif_id, region_id, rank, recovery,
       avg(recovery) OVER at_rank + 2 * stddev_pop(recovery) OVER at_rank AS bar
FROM curves
WINDOW at_rank AS (PARTITION BY folder, file_name, rank)
QUALIFY region_id IS NOT NULL
