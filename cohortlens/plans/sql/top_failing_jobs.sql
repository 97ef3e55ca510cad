WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
pj AS (SELECT job_id, count(*) FILTER (WHERE result_state = 'FAILED') AS failed_runs, count(*) AS runs
       FROM cur GROUP BY job_id),
rk AS (SELECT *, row_number() OVER (ORDER BY failed_runs DESC, job_id) AS rn FROM pj WHERE failed_runs > 0)
SELECT CAST(rn AS INTEGER) AS rank, rk.job_id, d.job_name, failed_runs, runs
FROM rk LEFT JOIN job_defs d ON rk.job_id = d.job_id WHERE rn <= 10
