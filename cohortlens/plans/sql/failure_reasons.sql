WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
f AS (
  SELECT job_id, run_id, start_time,
         coalesce(trim(split_part(regexp_extract(state_message, '^([^\r\n]*)', 1), 'Trace:', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS reason
  FROM cur WHERE result_state = 'FAILED'
),
agg AS (
  SELECT job_id, reason, count(*) AS failed_runs, max(start_time) AS last_start_time,
         max({'s': start_time, 'r': run_id}).r AS last_run_id
  FROM f GROUP BY job_id, reason
)
SELECT a.job_id, a.reason, d.job_name, a.failed_runs, a.last_start_time, a.last_run_id
FROM agg a LEFT JOIN job_defs d ON a.job_id = d.job_id
