-- uses: usable_readings
SELECT reading_id, water_body, station, matrix, analyte, unit, sample_date, measured, series_median, series_mad,
       0.6745 * (measured - series_median) / series_mad AS score
FROM usable_readings JOIN (
    SELECT water_body, station, matrix, analyte, unit, median(measured) AS series_median, mad(measured) AS series_mad
    FROM usable_readings
    GROUP BY ALL
    HAVING count(*) >= 8
) USING (water_body, station, matrix, analyte, unit)
WHERE series_mad > 0 AND abs(score) > 3.5
