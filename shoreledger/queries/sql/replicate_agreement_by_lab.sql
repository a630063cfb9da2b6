-- uses: keyed_readings
SELECT laboratory, analyte, count(*) AS n_sets, sum(n)::BIGINT AS n_results,
       count(*) FILTER (n_distinct = 1) AS n_identical,
       median(spread) AS median_spread, max(spread) AS max_spread
FROM (
    SELECT laboratory, analyte, count(*) AS n, count(DISTINCT measured) AS n_distinct,
           (max(measured) - min(measured)) / avg(measured) AS spread
    FROM keyed_readings
    WHERE measured > 0 AND unit IS NOT NULL AND laboratory IS NOT NULL
    GROUP BY water_body, matrix, station, analyte, sample_date, unit, laboratory
)
WHERE n > 1
GROUP BY laboratory, analyte
