WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
spans AS (SELECT job_id, start_time, end_time FROM cur WHERE end_time > start_time),
inst AS (
  SELECT s.job_id, s.start_time AS t,
         (SELECT count(*) FROM spans o WHERE o.job_id = s.job_id
            AND o.start_time <= s.start_time AND s.start_time < o.end_time) AS n
  FROM spans s
)
SELECT job_id, max(n) AS peak_concurrent, min(t) FILTER (WHERE n = pk) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY job_id) AS pk FROM inst)
GROUP BY job_id
