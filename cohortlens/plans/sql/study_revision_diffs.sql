WITH v AS (SELECT DISTINCT ON (record_id, updated_at) * FROM study_records ORDER BY record_id, updated_at),
d AS (
  SELECT record_id, updated_at, lag(updated_at) OVER w AS previous_updated_at,
         [CASE WHEN author IS DISTINCT FROM lag(author) OVER w THEN 'author' END,
         CASE WHEN year_published IS DISTINCT FROM lag(year_published) OVER w THEN 'year_published' END,
         CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END,
         CASE WHEN area_s IS DISTINCT FROM lag(area_s) OVER w THEN 'area_s' END,
         CASE WHEN age_range IS DISTINCT FROM lag(age_range) OVER w THEN 'age_range' END,
         CASE WHEN study_years IS DISTINCT FROM lag(study_years) OVER w THEN 'study_years' END,
         CASE WHEN sample_size IS DISTINCT FROM lag(sample_size) OVER w THEN 'sample_size' END,
         CASE WHEN number_of_cases IS DISTINCT FROM lag(number_of_cases) OVER w THEN 'number_of_cases' END,
         CASE WHEN asd_prevalence_estimate_per IS DISTINCT FROM lag(asd_prevalence_estimate_per) OVER w THEN 'asd_prevalence_estimate_per' END,
         CASE WHEN male_female_sex_ratio IS DISTINCT FROM lag(male_female_sex_ratio) OVER w THEN 'male_female_sex_ratio' END,
         CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END,
         CASE WHEN link_to_publication IS DISTINCT FROM lag(link_to_publication) OVER w THEN 'link_to_publication' END,
         CASE WHEN cdc_calculated_values IS DISTINCT FROM lag(cdc_calculated_values) OVER w THEN 'cdc_calculated_values' END,
         CASE WHEN adaptive_score_70 IS DISTINCT FROM lag(adaptive_score_70) OVER w THEN 'adaptive_score_70' END,
         CASE WHEN diagnosis_age_range_months IS DISTINCT FROM lag(diagnosis_age_range_months) OVER w THEN 'diagnosis_age_range_months' END,
         CASE WHEN diagnosis_median_age_months IS DISTINCT FROM lag(diagnosis_median_age_months) OVER w THEN 'diagnosis_median_age_months' END,
         CASE WHEN diagnosis_mean_age_months IS DISTINCT FROM lag(diagnosis_mean_age_months) OVER w THEN 'diagnosis_mean_age_months' END,
         CASE WHEN non_verbal_or_minimally_verbal IS DISTINCT FROM lag(non_verbal_or_minimally_verbal) OVER w THEN 'non_verbal_or_minimally_verbal' END,
         CASE WHEN percentage_of_individual IS DISTINCT FROM lag(percentage_of_individual) OVER w THEN 'percentage_of_individual' END,
         CASE WHEN iq_score_70 IS DISTINCT FROM lag(iq_score_70) OVER w THEN 'iq_score_70' END,
         CASE WHEN non_hispanic_white_hispanic IS DISTINCT FROM lag(non_hispanic_white_hispanic) OVER w THEN 'non_hispanic_white_hispanic' END,
         CASE WHEN white_black_prevalence_ratio IS DISTINCT FROM lag(white_black_prevalence_ratio) OVER w THEN 'white_black_prevalence_ratio' END,
         CASE WHEN autism_types_included IS DISTINCT FROM lag(autism_types_included) OVER w THEN 'autism_types_included' END,
         CASE WHEN case_criterion IS DISTINCT FROM lag(case_criterion) OVER w THEN 'case_criterion' END,
         CASE WHEN confidence_interval_ci IS DISTINCT FROM lag(confidence_interval_ci) OVER w THEN 'confidence_interval_ci' END,
         CASE WHEN case_identification_method IS DISTINCT FROM lag(case_identification_method) OVER w THEN 'case_identification_method' END] AS ch
  FROM v WINDOW w AS (PARTITION BY record_id ORDER BY updated_at)
)
SELECT record_id, updated_at, previous_updated_at, list_sort(list_filter(ch, lambda x: x IS NOT NULL)) AS changed_fields
FROM d WHERE previous_updated_at IS NOT NULL
