WITH cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1),
kept AS (SELECT * FROM cur WHERE sample_size IS NOT NULL AND number_of_cases IS NOT NULL)
SELECT record_id, sample_size AS raw_sample_size, number_of_cases AS raw_number_of_cases,
       (CASE WHEN regexp_matches(trim(replace(sample_size, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(replace(sample_size, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,18))) AS BIGINT) END) AS sample_size, (CASE WHEN regexp_matches(trim(replace(number_of_cases, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(replace(number_of_cases, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,18))) AS BIGINT) END) AS cases
FROM kept
