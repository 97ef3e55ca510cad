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
cfg AS (
  SELECT DISTINCT instance, trim(part, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS job_id
  FROM (SELECT instance, unnest(string_split(job_ids, ',')) AS part FROM exporters)
  WHERE trim(part, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
chosen AS (
  SELECT p.instance, p.job_id, arg_max(p.poll_id, {'t': p.scraped_at, 'p': p.poll_id}) AS poll_id
  FROM polls p JOIN scrapes s ON p.scrape_id = s.scrape_id
  JOIN cfg c ON p.instance = c.instance AND p.job_id = c.job_id
  WHERE s.scrape_usable GROUP BY p.instance, p.job_id
)
SELECT l.job_id, l.run_id, l.scraped_at, coalesce(l.result_state, 'UNKNOWN') AS result_state,
       CASE WHEN l.end_time <> 0 THEN (l.end_time - l.start_time) / 1000.0 ELSE 0.0 END AS duration_seconds,
       CAST(CASE coalesce(l.result_state, 'UNKNOWN') WHEN 'SUCCESS' THEN 1 WHEN 'FAILED' THEN 2 ELSE 0 END AS INTEGER) AS state_code,
       count(*) FILTER (WHERE l.result_state = 'FAILED') OVER (PARTITION BY l.poll_id) AS failed_runs
FROM listed l JOIN chosen c ON l.poll_id = c.poll_id
