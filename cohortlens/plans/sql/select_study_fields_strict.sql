SELECT author, year_published, country, area_s, study_years FROM study_records
