-- uses: collapsed_samples, readings_located
SELECT s.water_body, s.matrix, s.station, s.analyte, s.sample_date, mean_value AS measured, common_unit AS unit,
       n_source_rows, value_range, l.place_name, name_flag, l.lat, l.lon, coord_source, sample_year, semester,
       laboratory, criterion
FROM collapsed_samples s
JOIN readings_typed t ON t.row_no = first_row_no
JOIN readings_located l ON l.row_no = first_row_no
