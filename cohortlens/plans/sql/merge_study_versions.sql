WITH cur AS (SELECT * FROM study_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1),
v AS (SELECT record_id, min(updated_at) AS first_updated_at, count(DISTINCT updated_at) AS versions FROM study_records GROUP BY record_id)
SELECT cur.record_id, cur.updated_at, v.first_updated_at, v.versions, cur.author, cur.year_published, cur.country, cur.area_s, cur.age_range, cur.study_years, cur.sample_size, cur.number_of_cases, cur.asd_prevalence_estimate_per, cur.male_female_sex_ratio, cur.title, cur.link_to_publication, cur.cdc_calculated_values, cur.adaptive_score_70, cur.diagnosis_age_range_months, cur.diagnosis_median_age_months, cur.diagnosis_mean_age_months, cur.non_verbal_or_minimally_verbal, cur.percentage_of_individual, cur.iq_score_70, cur.non_hispanic_white_hispanic, cur.white_black_prevalence_ratio, cur.autism_types_included, cur.case_criterion, cur.confidence_interval_ci, cur.case_identification_method
FROM cur JOIN v ON cur.record_id = v.record_id
