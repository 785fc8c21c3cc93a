-- uses: region_set_mapping, home_rankings
SELECT *, if(min(auc) OVER in_set = max(auc) OVER in_set, NULL,
             round((auc - avg(auc) OVER in_set) / stddev_pop(auc) OVER in_set, 9)) AS nes
FROM (SELECT folder, file_name, motif_id, count(*) AS n_members,
             sum(greatest((n_regions + 99) // 100 - rank, 0)) / sum((n_regions + 99) // 100) AS auc
      FROM region_set_mapping JOIN home_rankings USING (region_id)
      WHERE for_ranking
      GROUP BY ALL)
WINDOW in_set AS (PARTITION BY folder, file_name)
