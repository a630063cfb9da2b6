-- uses: usable_readings
SELECT matrix, analyte, unit,
       CASE WHEN water_body IS NULL THEN 'all' WHEN reading_year IS NULL THEN 'body' ELSE 'body_year' END AS grain,
       water_body, reading_year, count(*) AS n_readings, count(DISTINCT site) AS n_stations,
       avg(measured) AS mean_measured, median(measured) AS median_measured, max(measured) AS max_measured
FROM (SELECT *, year(sample_date)::INTEGER AS reading_year, [water_body, station] AS site FROM usable_readings)
GROUP BY matrix, analyte, unit, ROLLUP (water_body, reading_year)
