WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
)
SELECT run_id, job_id, coalesce(result_state, 'UNKNOWN') AS result_state,
       CASE WHEN end_time <> 0 THEN (end_time - start_time) / 1000.0 ELSE 0.0 END AS duration_seconds,
       CAST(CASE result_state WHEN 'SUCCESS' THEN 1 WHEN 'FAILED' THEN 2 ELSE 0 END AS INTEGER) AS state_code
FROM cur
