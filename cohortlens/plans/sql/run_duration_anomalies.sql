WITH cur AS (
  SELECT run_id, job_id, run_name, start_time, end_time, setup_duration, execution_duration,
         cleanup_duration, state.life_cycle_state AS life_cycle_state,
         state.result_state AS result_state, state.state_message AS state_message,
         state.user_cancelled_or_timedout AS user_cancelled_or_timedout, "trigger",
         attempt_number, original_attempt_run_id, creator_user_name, exported_at
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
fin AS (SELECT *, (end_time - start_time) / 1000.0 AS d FROM cur WHERE end_time <> 0),
med AS (
  SELECT job_id, median(d) AS m FROM fin WHERE result_state = 'SUCCESS'
  GROUP BY job_id HAVING count(*) >= 10
)
SELECT fin.run_id, fin.job_id, coalesce(fin.result_state, 'UNKNOWN') AS result_state,
       fin.d AS duration_seconds, med.m AS job_median_seconds, fin.d / med.m AS ratio
FROM fin JOIN med ON fin.job_id = med.job_id
WHERE med.m > 0 AND fin.d > 3 * med.m
