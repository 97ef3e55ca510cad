WITH cur AS (
  SELECT run_id, job_id, start_time, end_time, state.result_state AS result_state
  FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
r AS (
  SELECT job_id, run_id, start_time, end_time, result_state,
         lead(start_time, 5) OVER (PARTITION BY job_id ORDER BY start_time, run_id) AS hidden_at
  FROM cur
),
b AS (
  SELECT CAST(ceil(min(start_time) / 30000.0) AS BIGINT) * 30000 AS t0,
         CAST(floor(max(start_time) / 30000.0) AS BIGINT) * 30000 AS t1
  FROM cur
),
ticks AS (SELECT unnest(range(t0, t1 + 1, 30000)) AS t FROM b),
samples AS (
  SELECT ticks.t, r.job_id, r.run_id,
         CASE WHEN r.end_time > 0 AND r.end_time <= ticks.t AND r.result_state IS NOT NULL
              THEN r.result_state ELSE 'UNKNOWN' END AS state
  FROM r JOIN ticks ON r.start_time <= ticks.t AND (r.hidden_at IS NULL OR ticks.t < r.hidden_at)
)
SELECT timezone('UTC', epoch_ms(t)) AS ts, job_id, run_id, state,
       CASE state WHEN 'SUCCESS' THEN 1.0 WHEN 'FAILED' THEN 2.0 ELSE 0.0 END AS value
FROM samples
