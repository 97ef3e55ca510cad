WITH cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1)
SELECT record_id, 'missing_sample_size' AS reason, sample_size AS raw_value FROM cur WHERE sample_size IS NULL
UNION ALL
SELECT record_id, 'missing_case_count' AS reason, number_of_cases AS raw_value FROM cur WHERE number_of_cases IS NULL
UNION ALL
SELECT record_id, 'unreadable_sample_size' AS reason, sample_size AS raw_value FROM cur WHERE sample_size IS NOT NULL AND (CASE WHEN regexp_matches(trim(replace(sample_size, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(replace(sample_size, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL
UNION ALL
SELECT record_id, 'unreadable_case_count' AS reason, number_of_cases AS raw_value FROM cur WHERE number_of_cases IS NOT NULL AND (CASE WHEN regexp_matches(trim(replace(number_of_cases, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(trim(replace(number_of_cases, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,18))) AS BIGINT) END) IS NULL
UNION ALL
SELECT record_id, 'unreadable_year_published' AS reason, year_published AS raw_value FROM cur WHERE year_published IS NOT NULL AND (CASE WHEN regexp_matches(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) IS NULL
UNION ALL
SELECT record_id, 'unreadable_prevalence' AS reason, asd_prevalence_estimate_per AS raw_value FROM cur WHERE asd_prevalence_estimate_per IS NOT NULL AND (CASE WHEN regexp_matches(trim(asd_prevalence_estimate_per, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(asd_prevalence_estimate_per, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) IS NULL
UNION ALL
SELECT record_id, 'no_study_year' AS reason, study_years AS raw_value FROM cur WHERE TRY_CAST(NULLIF(regexp_extract(study_years, '([0-9]{4})', 1), '') AS INTEGER) IS NULL
UNION ALL
SELECT record_id, 'no_age_range' AS reason, age_range AS raw_value FROM cur WHERE TRY_CAST(NULLIF(regexp_replace(regexp_extract(age_range, '([0-9]+(?:\s*\.\s*[0-9]+)?)\s*to\s*([0-9]+(?:\s*\.\s*[0-9]+)?)', 1), '\s+', '', 'g'), '') AS DOUBLE) IS NULL
UNION ALL
SELECT record_id, 'unreadable_sex_ratio' AS reason, male_female_sex_ratio AS raw_value FROM cur WHERE male_female_sex_ratio IS NOT NULL AND (CASE WHEN regexp_matches(trim(male_female_sex_ratio, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(male_female_sex_ratio, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) IS NULL
