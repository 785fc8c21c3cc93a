-- The file that counts for each step, with its five metrics.
WITH files AS (
    SELECT log_dir, split_part(file_name, '.', 1) AS step, max(file_name) AS file_name
    FROM run_logs
    WHERE file_name LIKE '%.log' AND lower(file_name) LIKE '%step%'
    GROUP BY ALL
), last_lines AS (
    SELECT log_dir, step, file_name, max(logged_at) AS last_logged_at,
           [arg_max(line_text, line_no) FILTER (line_text LIKE '%User time%'),
            arg_max(line_text, line_no) FILTER (line_text LIKE '%System time%'),
            regexp_replace(arg_max(line_text, line_no) FILTER (line_text LIKE '%Percent of CPU%'),
                           '%\s*$', ''),
            arg_max(line_text, line_no) FILTER (line_text LIKE '%Maximum resident set size%')] AS lines,
           arg_max(line_text, line_no) FILTER (line_text LIKE '%wall clock%') AS clock_line
    FROM run_logs JOIN files USING (log_dir, file_name)
    GROUP BY ALL
), readings AS (
    SELECT *,
           [coalesce(try_cast(regexp_extract(line, ':\s*(\d+(\.\d+)?)\s*$', 1) AS DOUBLE), 0)
            FOR line IN lines] AS numbers,
           try_cast(string_split(regexp_extract(
               clock_line, '\):\s*((\d+(\.\d+)?:){1,2}\d+(\.\d+)?)\s*$', 1), ':') AS DOUBLE[]) AS clock
    FROM last_lines
)
SELECT log_dir, step, file_name, numbers[1] AS user_time, numbers[2] AS system_time,
       numbers[3] AS percent_cpu,
       coalesce(coalesce(clock[-3], 0) * 3600 + clock[-2] * 60 + clock[-1], 0) AS wall_clock,
       numbers[4] / 1048576 AS max_ram_gb, last_logged_at
FROM readings
