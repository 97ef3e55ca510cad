WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
r AS (SELECT c.run_id, c.job_id, c.start_time, c.end_time, c."trigger", d.max_concurrent_runs
      FROM cur c JOIN job_defs d ON c.job_id = d.job_id)
SELECT s.run_id, s.job_id, s.start_time,
       (SELECT count(*) FROM r o WHERE o.job_id = s.job_id AND o.run_id <> s.run_id
          AND o.start_time <= s.start_time AND (o.end_time = 0 OR s.start_time < o.end_time)) AS busy,
       s.max_concurrent_runs, s."trigger"
FROM r s
WHERE (SELECT count(*) FROM r o WHERE o.job_id = s.job_id AND o.run_id <> s.run_id
          AND o.start_time <= s.start_time AND (o.end_time = 0 OR s.start_time < o.end_time)) >= s.max_concurrent_runs
