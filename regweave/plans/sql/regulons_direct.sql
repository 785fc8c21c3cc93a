-- uses: all_regulons
SELECT * EXCLUDE (is_extended) FROM all_regulons WHERE NOT is_extended
