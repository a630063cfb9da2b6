-- uses: usable_readings
SELECT water_body, station, matrix, analyte, unit, count(DISTINCT a.sample_date) + 1 AS n_readings,
       min(a.sample_date) AS first_date, max(b.sample_date) AS last_date,
       median((b.measured - a.measured) / (b.sample_date - a.sample_date) * 365.25) AS slope_per_year,
       count(*) FILTER (b.measured > a.measured) AS n_rising, count(*) FILTER (b.measured < a.measured) AS n_falling
FROM usable_readings a JOIN usable_readings b USING (water_body, station, matrix, analyte, unit)
WHERE a.sample_date < b.sample_date
GROUP BY water_body, station, matrix, analyte, unit
HAVING n_readings >= 8
