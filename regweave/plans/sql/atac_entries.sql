-- Each accessibility entry once; number is null where its text is no finite decimal number.
SELECT *, coalesce(number, 0) AS fragments
FROM (
    SELECT sample_id, peak, barcode, loaded_at,
           CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(raw_value AS DOUBLE))
                THEN try_cast(raw_value AS DOUBLE) END AS number
    FROM (SELECT DISTINCT * FROM atac_counts)
)
