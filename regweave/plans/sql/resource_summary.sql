-- uses: step_resource_metrics
-- In whole hundredths, so that exact halves can be told.
WITH steps AS (
    SELECT log_dir,
           round_even(round(100 * COLUMNS('^.*_time$|^percent_cpu$|^wall_clock$|^max_ram_gb$'), 7), 0) AS "\0"
    FROM step_resource_metrics
)
SELECT log_dir, count(*)::INT AS n_steps, sum(user_time) / 100 AS user_time,
       sum(system_time) / 100 AS system_time, round_even(avg(percent_cpu), 0) / 100 AS percent_cpu,
       sum(wall_clock) / 100 AS wall_clock, max(max_ram_gb) / 100 AS max_ram_gb
FROM steps
GROUP BY ALL
