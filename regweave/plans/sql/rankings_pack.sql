-- uses: home_rankings
SELECT region_id, list(rank ORDER BY motif_id) AS ranks, if(n_regions <= 32768, 16, 32) AS rank_bits
FROM home_rankings
GROUP BY ALL
