WITH cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1)
SELECT record_id, age_range, TRY_CAST(NULLIF(regexp_replace(regexp_extract(age_range, '([0-9]+(?:\s*\.\s*[0-9]+)?)\s*to\s*([0-9]+(?:\s*\.\s*[0-9]+)?)', 1), '\s+', '', 'g'), '') AS DOUBLE) AS youngest_age, TRY_CAST(NULLIF(regexp_replace(regexp_extract(age_range, '([0-9]+(?:\s*\.\s*[0-9]+)?)\s*to\s*([0-9]+(?:\s*\.\s*[0-9]+)?)', 2), '\s+', '', 'g'), '') AS DOUBLE) AS oldest_age
FROM cur
