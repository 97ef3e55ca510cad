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
means AS (SELECT round(avg(youngest_age), 1) AS my, round(avg(oldest_age), 1) AS mo, avg(sex_ratio) AS ms FROM parsed),
clean AS (
  SELECT record_id, areas, prevalence_per_1000, author, country, coalesce(sex_ratio, ms) AS sex_ratio,
         cases, sample_size, year_published, year_started, year_ended,
         coalesce(youngest_age, my) AS youngest_age, coalesce(oldest_age, mo) AS oldest_age
  FROM parsed, means
),
legend AS (SELECT * FROM (VALUES (1, '0-10,000', 'green'), (2, '10,001-500,000', 'yellow'),
                                 (3, '500,001-5,000,000', 'blue'), (4, '5,000,001+', 'red')) t(bin_order, size_bin, colour)),
b AS (SELECT CASE WHEN sample_size IS NULL OR sample_size < 0 THEN NULL
            WHEN sample_size <= 10000 THEN '0-10,000'
            WHEN sample_size <= 500000 THEN '10,001-500,000'
            WHEN sample_size <= 5000000 THEN '500,001-5,000,000'
            ELSE '5,000,001+' END AS size_bin FROM clean)
SELECT CAST(l.bin_order AS INTEGER) AS bin_order, l.size_bin, l.colour,
       (SELECT count(*) FROM b WHERE b.size_bin = l.size_bin) AS studies
FROM legend l
