WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
pj AS (
  SELECT job_id, arg_max(run_id, {'s': start_time, 'r': run_id}) AS last_run_id,
         max(start_time) AS last_start_time,
         coalesce(arg_max({'v': result_state}, {'s': start_time, 'r': run_id}).v, 'UNKNOWN') AS last_result,
         max(end_time) FILTER (WHERE result_state = 'SUCCESS') AS last_success_end,
         count(*) AS runs
  FROM cur GROUP BY job_id
)
SELECT d.job_id, d.job_name, pj.last_run_id, pj.last_start_time, pj.last_result, pj.last_success_end,
       coalesce(pj.runs, 0) AS runs
FROM job_defs d LEFT JOIN pj ON d.job_id = pj.job_id
