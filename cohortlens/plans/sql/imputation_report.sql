WITH cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1),
kept AS (SELECT * FROM cur WHERE sample_size IS NOT NULL AND number_of_cases IS NOT NULL),
parsed AS (
  SELECT record_id, coalesce(area_s, 'Unknown') AS areas,
         (CASE WHEN regexp_matches(trim(asd_prevalence_estimate_per, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(asd_prevalence_estimate_per, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS prevalence_per_1000, author, country,
         (CASE WHEN regexp_matches(trim(male_female_sex_ratio, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(male_female_sex_ratio, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS sex_ratio,
         (CASE WHEN regexp_matches(trim(replace(number_of_cases, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(replace(number_of_cases, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,18))) AS BIGINT) END) AS cases, (CASE WHEN regexp_matches(trim(replace(sample_size, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(replace(sample_size, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,18))) AS BIGINT) END) AS sample_size,
         TRY_CAST(trunc((CASE WHEN regexp_matches(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)) AS INTEGER) AS year_published,
         coalesce(TRY_CAST(NULLIF(regexp_extract(study_years, '([0-9]{4})', 1), '') AS INTEGER), TRY_CAST(trunc((CASE WHEN regexp_matches(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)) AS INTEGER)) AS year_started,
         coalesce(TRY_CAST(coalesce(NULLIF(regexp_extract(study_years, '([0-9]{4})$', 1), ''), list_extract(regexp_extract_all(study_years, '[0-9]{4}'), -1)) AS INTEGER), TRY_CAST(trunc((CASE WHEN regexp_matches(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)) AS INTEGER)) AS year_ended,
         TRY_CAST(NULLIF(regexp_replace(regexp_extract(age_range, '([0-9]+(?:\s*\.\s*[0-9]+)?)\s*to\s*([0-9]+(?:\s*\.\s*[0-9]+)?)', 1), '\s+', '', 'g'), '') AS DOUBLE) AS youngest_age, TRY_CAST(NULLIF(regexp_replace(regexp_extract(age_range, '([0-9]+(?:\s*\.\s*[0-9]+)?)\s*to\s*([0-9]+(?:\s*\.\s*[0-9]+)?)', 2), '\s+', '', 'g'), '') AS DOUBLE) AS oldest_age
  FROM kept
),
f AS (
  SELECT count(*) FILTER (WHERE youngest_age IS NULL) AS ny, count(*) FILTER (WHERE oldest_age IS NULL) AS no,
         count(*) FILTER (WHERE sex_ratio IS NULL) AS ns,
         (SELECT count(*) FROM kept WHERE area_s IS NULL) AS na,
         (SELECT count(*) FROM kept WHERE TRY_CAST(NULLIF(regexp_extract(study_years, '([0-9]{4})', 1), '') AS INTEGER) IS NULL) AS nst,
         (SELECT count(*) FROM kept WHERE TRY_CAST(coalesce(NULLIF(regexp_extract(study_years, '([0-9]{4})$', 1), ''), list_extract(regexp_extract_all(study_years, '[0-9]{4}'), -1)) AS INTEGER) IS NULL) AS nen,
         round(avg(youngest_age), 1) AS my, round(avg(oldest_age), 1) AS mo, avg(sex_ratio) AS ms
  FROM parsed
)
SELECT 'youngest_age' AS column_name, ny AS filled_rows, my AS fill_value FROM f
UNION ALL SELECT 'oldest_age', no, mo FROM f
UNION ALL SELECT 'sex_ratio', ns, ms FROM f
UNION ALL SELECT 'areas', na, CAST(NULL AS DOUBLE) FROM f
UNION ALL SELECT 'year_started', nst, CAST(NULL AS DOUBLE) FROM f
UNION ALL SELECT 'year_ended', nen, CAST(NULL AS DOUBLE) FROM f
