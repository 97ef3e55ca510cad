WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
d AS (
  SELECT job_id, run_id, start_time, end_time, result_state,
         row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id) AS pos,
         sum(CASE WHEN result_state = 'FAILED' THEN 0 ELSE 1 END)
           OVER (PARTITION BY job_id ORDER BY start_time, run_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM cur WHERE result_state IS NOT NULL
),
st AS (
  SELECT job_id, grp, arg_min(run_id, pos) AS first_run_id, arg_max(run_id, pos) AS last_run_id,
         count(*) AS failed_runs, arg_min(start_time, pos) AS started_at,
         arg_max(end_time, pos) AS ended_at, max(pos) AS last_pos
  FROM d WHERE result_state = 'FAILED' GROUP BY job_id, grp
),
rec AS (
  SELECT st.job_id, st.grp,
         (SELECT arg_min(s.run_id, s.pos) FROM d s WHERE s.job_id = st.job_id AND s.pos > st.last_pos AND s.result_state = 'SUCCESS') AS recovered_run_id,
         (SELECT arg_min(s.end_time, s.pos) FROM d s WHERE s.job_id = st.job_id AND s.pos > st.last_pos AND s.result_state = 'SUCCESS') AS rec_end
  FROM st
)
SELECT st.job_id, first_run_id, last_run_id, failed_runs, started_at, ended_at, recovered_run_id,
       (rec_end - ended_at) / 1000.0 AS recovery_seconds
FROM st JOIN rec ON st.job_id = rec.job_id AND st.grp = rec.grp
