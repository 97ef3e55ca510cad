WITH cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1)
SELECT record_id, study_years, TRY_CAST(trunc((CASE WHEN regexp_matches(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)) AS INTEGER) AS year_published,
       coalesce(TRY_CAST(NULLIF(regexp_extract(study_years, '([0-9]{4})', 1), '') AS INTEGER), TRY_CAST(trunc((CASE WHEN regexp_matches(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)) AS INTEGER)) AS year_started,
       coalesce(TRY_CAST(coalesce(NULLIF(regexp_extract(study_years, '([0-9]{4})$', 1), ''), list_extract(regexp_extract_all(study_years, '[0-9]{4}'), -1)) AS INTEGER), TRY_CAST(trunc((CASE WHEN regexp_matches(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_published, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)) AS INTEGER)) AS year_ended
FROM cur
