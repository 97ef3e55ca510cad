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
cur AS (
  SELECT run_id, state.result_state AS result_state FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY exported_at DESC) = 1
),
nl AS (
  SELECT run_id, arg_max({'j': job_id, 'r': result_state}, {'t': scraped_at, 'p': poll_id}) AS l
  FROM listed WHERE result_state IS NOT NULL GROUP BY run_id
)
SELECT nl.run_id, nl.l.j AS job_id, nl.l.r AS listed_result, c.result_state AS history_result,
       CASE WHEN c.run_id IS NULL THEN 'missing_in_history' ELSE 'result_mismatch' END AS issue
FROM nl LEFT JOIN cur c ON nl.run_id = c.run_id
WHERE c.run_id IS NULL OR c.result_state IS DISTINCT FROM nl.l.r
