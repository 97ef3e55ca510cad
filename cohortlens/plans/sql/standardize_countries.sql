WITH RECURSIVE cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1),
texts AS (
  SELECT country, regexp_replace(lower(country), '[^\p{L}]', '', 'g') AS key, count(*) AS studies
  FROM cur WHERE sample_size IS NOT NULL AND number_of_cases IS NOT NULL AND country IS NOT NULL GROUP BY country
),
named AS (
  SELECT key, trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name, sum(studies) AS studies
  FROM texts WHERE key <> '' GROUP BY ALL
),
grouped AS (
  SELECT key, name, sum(studies) OVER (PARTITION BY key) AS size FROM named
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY studies DESC, name) = 1
),
joins AS (
  SELECT a.key, b.key AS target FROM grouped a JOIN grouped b
    ON length(a.key) >= 6 AND b.size >= 10 * a.size AND levenshtein(a.key, b.key) <= 2
  QUALIFY row_number() OVER (PARTITION BY a.key ORDER BY levenshtein(a.key, b.key), b.size DESC, b.key) = 1
),
steps AS (
  SELECT key, key AS target, 0 AS step FROM grouped
  UNION ALL
  SELECT s.key, j.target, s.step + 1 FROM steps s JOIN joins j ON j.key = s.target
),
last AS (SELECT key, target FROM steps QUALIFY row_number() OVER (PARTITION BY key ORDER BY step DESC) = 1)
SELECT t.country, g.name AS standard_country, t.studies
FROM texts t LEFT JOIN last l ON l.key = t.key LEFT JOIN grouped g ON g.key = l.target
