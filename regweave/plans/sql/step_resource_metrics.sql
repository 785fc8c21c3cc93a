-- uses: step_reports
SELECT * EXCLUDE (file_name, last_logged_at), user_time / nullif(percent_cpu, 0) AS user_per_cpu,
       system_time / nullif(percent_cpu, 0) AS system_per_cpu
FROM step_reports
