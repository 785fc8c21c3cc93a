-- uses: imputed_values
SELECT * FROM imputed_values WHERE imputed > 0
