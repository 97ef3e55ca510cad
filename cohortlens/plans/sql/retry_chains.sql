WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
)
SELECT original_attempt_run_id AS original_run_id, max(job_id) AS job_id, count(*) AS attempts,
       arg_max(run_id, {'a': attempt_number, 's': start_time, 'r': run_id}) AS final_run_id,
       coalesce(arg_max({'v': result_state}, {'a': attempt_number, 's': start_time, 'r': run_id}).v, 'UNKNOWN') AS final_result,
       min(start_time) AS first_start, max(end_time) AS last_end,
       coalesce(arg_max({'v': result_state}, {'a': attempt_number, 's': start_time, 'r': run_id}).v, 'UNKNOWN') = 'SUCCESS' AS recovered
FROM cur GROUP BY original_attempt_run_id HAVING max(attempt_number) > 0
