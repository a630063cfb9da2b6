-- uses: collapsed_samples
SELECT row_no, water_body, matrix, station, analyte, sample_date, measured, unit, laboratory, n_units, n_source_rows
FROM keyed_readings JOIN collapsed_samples USING (water_body, matrix, station, analyte, sample_date)
WHERE n_units > 1
