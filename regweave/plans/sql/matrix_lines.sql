-- The non-empty lines of the wide files as lists of fields, each beside its file's header.
WITH lines AS (
    SELECT file_path, line_no,
           [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(text, ',')] AS fields
    FROM (SELECT DISTINCT file_path, line_no, regexp_replace(line_text, '\r$', '') AS text
          FROM matrix_csv_lines)
    WHERE text != ''
)
SELECT *
FROM lines LEFT JOIN (SELECT file_path, fields AS header FROM lines WHERE line_no = 1) USING (file_path)
