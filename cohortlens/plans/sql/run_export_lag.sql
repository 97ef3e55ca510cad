SELECT run_id, arg_min(job_id, exported_at) AS job_id, arg_min(end_time, exported_at) AS end_time,
       min(exported_at) AS first_final_export,
       (epoch_ms(min(exported_at)) - arg_min(end_time, exported_at)) / 1000.0 AS lag_seconds
FROM job_runs WHERE end_time <> 0 GROUP BY run_id
