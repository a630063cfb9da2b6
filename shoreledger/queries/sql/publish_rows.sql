-- uses: readings_clean_national
SELECT water_body, matrix, station, analyte, sample_date, measured, unit, lat, lon, coord_source, sample_year, semester,
       laboratory, n_source_rows::INTEGER AS n_source_rows
FROM readings_clean_national
WHERE upper(water_body) IN ('BRUMALDE', 'MIRQUEN', 'MIRQUÉN', 'SALTRAVA', 'VELDORA')
