-- uses: readings_clean_national
SELECT water_body, matrix, station, analyte, sample_date, measured, unit, n_source_rows, value_range, laboratory
FROM readings_clean_national
