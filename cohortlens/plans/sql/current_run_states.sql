WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
)
SELECT * FROM cur
