-- uses: usable_readings
SELECT a.reading_id, a.sample_date, a.measured, count(*) AS n_window, avg(b.measured) AS window_mean,
       max(b.measured) AS window_max
FROM usable_readings a JOIN usable_readings b USING (water_body, station, matrix, analyte, unit)
WHERE a.sample_date - b.sample_date BETWEEN 0 AND 729
GROUP BY ALL
