-- uses: usable_readings
SELECT water_body, station, matrix, analyte, unit, sample_date, measured, lat, lon,
       lag(sample_date) OVER in_time AS prior_date, lag(measured) OVER in_time AS prior_measured,
       count(*) OVER in_time AS n_readings
FROM usable_readings
WINDOW in_time AS (PARTITION BY water_body, station, matrix, analyte, unit ORDER BY sample_date)
QUALIFY lead(sample_date) OVER in_time IS NULL
