-- uses: keyed_readings, readings_located, station_point_votes
SELECT t.water_body, matrix, t.station, analyte, sample_date, if(is_mixed, NULL, mean_value) AS measured,
       if(is_mixed, 'CONFLICT', unit) AS unit, n_source_rows, value_range, l.place_name, name_flag, l.lat, l.lon,
       if(most_votes = 1, 'row_reported_unverified', coord_source) AS coord_source, sample_year, semester,
       laboratory, criterion
FROM (
    SELECT min(row_no) AS row_no, avg(measured) AS mean_value, count(DISTINCT [unit]) > 1 AS is_mixed,
           count(*) AS n_source_rows, max(measured) - min(measured) AS value_range
    FROM keyed_readings
    WHERE measured IS NOT NULL
    GROUP BY water_body, matrix, station, analyte, sample_date
)
JOIN readings_typed t USING (row_no)
JOIN readings_located l USING (row_no)
LEFT JOIN (SELECT water_body, station, max(n) AS most_votes FROM station_point_votes GROUP BY ALL) p
    ON p.water_body = t.water_body AND p.station = t.station
