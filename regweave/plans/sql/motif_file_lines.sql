SELECT file_name, motif_id, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
FROM (SELECT *, string_split(content, chr(10)) AS lines FROM motif_files)
