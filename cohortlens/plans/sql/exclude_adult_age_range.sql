WITH cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1)
SELECT record_id, age_range FROM cur WHERE age_range IS NOT NULL AND age_range <> '18 to 64'
