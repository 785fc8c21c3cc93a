-- uses: contrast_tests
SELECT * EXCLUDE (mode) FROM contrast_tests WHERE mode = 'plain' AND log2fc >= 0.05
