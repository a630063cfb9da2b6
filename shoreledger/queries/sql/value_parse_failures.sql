-- uses: readings_typed, readings_without_markers
SELECT row_no, t.water_body, t.matrix, t.station, t.analyte, sample_year, value_text, t.unit
FROM readings_typed t JOIN readings_without_markers USING (row_no)
WHERE measured IS NULL
