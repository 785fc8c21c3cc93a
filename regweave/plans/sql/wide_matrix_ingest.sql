-- uses: matrix_lines
SELECT file_path, line_no, col_no::INT AS col_no, feature, barcode, try_cast(field AS DOUBLE) AS value
FROM (SELECT file_path, line_no, fields[1] AS feature, unnest(range(len(fields))) AS col_no,
             unnest(header) AS barcode, unnest(fields) AS field
      FROM matrix_lines
      WHERE line_no > 1 AND len(fields) = len(header))
WHERE col_no > 0 AND regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(value) AND value != 0
