WITH parts AS (
  SELECT instance, unnest(string_split(job_ids, ',')) AS raw_job_id,
         generate_subscripts(string_split(job_ids, ','), 1) AS idx
  FROM exporters
),
kept AS (
  SELECT instance, raw_job_id, trim(raw_job_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS job_id,
         row_number() OVER (PARTITION BY instance ORDER BY idx) AS position
  FROM parts WHERE trim(raw_job_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
)
SELECT instance, CAST(position AS INTEGER) AS position, raw_job_id, job_id,
       job_id IN (SELECT CAST(job_id AS VARCHAR) FROM job_defs WHERE job_id IS NOT NULL) AS known
FROM kept
