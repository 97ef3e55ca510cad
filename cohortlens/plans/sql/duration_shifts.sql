WITH cur AS (SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1),
done AS (
  SELECT job_id, run_id, start_time, end_time - start_time AS d,
         row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id) AS i
  FROM cur WHERE state.result_state = 'SUCCESS' AND end_time <> 0
),
series AS (
  SELECT a.job_id, a.i AS t, a.n,
         sum(a.balance) OVER (PARTITION BY a.job_id ORDER BY a.i) AS u
  FROM (SELECT x.job_id, x.i, count(*) AS n, sum(sign(x.d - y.d)) AS balance
        FROM done x JOIN done y ON x.job_id = y.job_id GROUP BY x.job_id, x.i) a
),
peak AS (
  SELECT job_id, n, t, abs(u) AS k FROM series WHERE n >= 20 AND u <> 0
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY abs(u) DESC, t) = 1
)
SELECT p.job_id, p.n AS runs,
       max(CASE WHEN d.i = p.t + 1 THEN d.run_id END) AS shift_run_id,
       max(CASE WHEN d.i = p.t + 1 THEN d.start_time END) AS shifted_at,
       median(d.d / 1000.0) FILTER (d.i <= p.t) AS before_seconds,
       median(d.d / 1000.0) FILTER (d.i > p.t) AS after_seconds,
       least(1.0, 2 * exp(-6.0 * p.k * p.k / (p.n::DOUBLE ** 3 + p.n::DOUBLE ** 2))) AS p_value
FROM peak p JOIN done d ON d.job_id = p.job_id
GROUP BY p.job_id, p.n, p.t, p.k
