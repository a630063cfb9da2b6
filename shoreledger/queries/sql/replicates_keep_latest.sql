-- uses: collapsed_samples
SELECT s.water_body, s.matrix, s.station, s.analyte, s.sample_date, last_row_no, latest.measured,
       mean_value AS mean_measured, common_unit AS unit, n_source_rows, value_range, earliest.laboratory
FROM collapsed_samples s
JOIN keyed_readings earliest ON earliest.row_no = first_row_no
JOIN keyed_readings latest ON latest.row_no = last_row_no
