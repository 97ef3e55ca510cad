WITH polls AS (
  SELECT poll_id, scrape_id, instance, job_key, trim(job_key, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS job_id, scraped_at,
         status_code, body,
         status_code = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS usable
  FROM run_listings
  QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY received_at) = 1
),
jpolls AS (SELECT *, CASE WHEN usable THEN body END AS jbody FROM polls),
scrapes AS (SELECT scrape_id, bool_and(usable) AS scrape_usable FROM polls GROUP BY scrape_id),
listed AS (
  SELECT p.poll_id, p.scrape_id, p.instance, p.scraped_at, p.job_id, s.scrape_usable,
         coalesce(TRY_CAST(json_extract_string(r.value, '$.run_id') AS BIGINT), 0) AS run_id,
         coalesce(TRY_CAST(json_extract_string(r.value, '$.start_time') AS BIGINT), 0) AS start_time,
         coalesce(TRY_CAST(json_extract_string(r.value, '$.end_time') AS BIGINT), 0) AS end_time,
         json_extract_string(r.value, '$.state.life_cycle_state') AS life_cycle_state,
         json_extract_string(r.value, '$.state.result_state') AS result_state,
         TRY_CAST(json_extract_string(r.value, '$.attempt_number') AS INTEGER) AS attempt_number
  FROM jpolls p JOIN scrapes s ON p.scrape_id = s.scrape_id,
       json_each(CASE WHEN json_type(json_extract(p.jbody, '$.runs')) = 'ARRAY' THEN json_extract(p.jbody, '$.runs') END) r
  WHERE p.usable
),
samples AS (
  SELECT scraped_at AS ts, instance, job_id, run_id, 'job_run_duration_seconds' AS metric,
         CAST(NULL AS VARCHAR) AS state,
         CASE WHEN end_time <> 0 THEN (end_time - start_time) / 1000.0 ELSE 0.0 END AS value
  FROM listed WHERE scrape_usable
  UNION ALL
  SELECT scraped_at, instance, job_id, run_id, 'job_run_state', coalesce(result_state, 'UNKNOWN'),
         CASE coalesce(result_state, 'UNKNOWN') WHEN 'SUCCESS' THEN 1.0 WHEN 'FAILED' THEN 2.0 ELSE 0.0 END
  FROM listed WHERE scrape_usable
)
SELECT s.*, e.scrape_job AS job, e.app FROM samples s LEFT JOIN exporters e ON s.instance = e.instance
