WITH lines AS (
    SELECT *, max(if(line_text LIKE '>%', line_no, NULL))
                  OVER (PARTITION BY file_path ORDER BY line_no) AS header_no
    FROM (SELECT DISTINCT * FROM genome_fasta_lines)
), records AS (
    SELECT file_path, header_no,
           regexp_extract(arg_min(line_text, line_no)[2:], '[^ \t\r\n]+') AS chrom,
           string_agg(regexp_replace(line_text, '[ \t\r\n]', '', 'g'), '' ORDER BY line_no)
               FILTER (line_no > header_no) AS sequence
    FROM lines
    WHERE header_no IS NOT NULL
    GROUP BY file_path, header_no
), accepted AS (
    SELECT file_path, chrom, regexp_extract_all(sequence, '(?s).{1,1000}') AS pieces
    FROM records
    WHERE chrom != ''
    QUALIFY header_no = min(header_no) OVER (PARTITION BY file_path, chrom)
)
SELECT file_path, chrom, 1000 * unnest(range(len(pieces))) AS chunk_start, unnest(pieces) AS bases
FROM accepted
