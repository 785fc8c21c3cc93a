-- uses: step_resource_metrics
SELECT log_dir, count(*)::INT AS n_steps, count(*) FILTER (percent_cpu = 0)::INT AS n_skipped,
       sum(user_per_cpu) AS user_per_cpu, sum(system_per_cpu) AS system_per_cpu
FROM step_resource_metrics
GROUP BY ALL
