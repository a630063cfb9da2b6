-- uses: usable_readings
SELECT matrix, analyte, unit, reading_year, count(*) FILTER (in_bay) AS bay_stations,
       count(*) FILTER (NOT in_bay) AS comparison_stations, median(mean_value) FILTER (in_bay) AS bay_level,
       median(mean_value) FILTER (NOT in_bay) AS comparison_level, bay_level / nullif(comparison_level, 0) AS ratio
FROM (
    SELECT matrix, analyte, unit, year(sample_date)::INTEGER AS reading_year, water_body, station,
           upper(water_body) IN ('BRUMALDE', 'MIRQUEN', 'MIRQUÉN') AS in_bay, avg(measured) AS mean_value
    FROM usable_readings
    WHERE upper(water_body) IN ('BRUMALDE', 'MIRQUEN', 'MIRQUÉN', 'SALTRAVA', 'VELDORA')
    GROUP BY ALL
)
GROUP BY matrix, analyte, unit, reading_year
