-- uses: judged_readings
WITH cleared AS (
    SELECT *, min(sample_date) FILTER (NOT exceeds) OVER from_here_on AS cleared_date
    FROM judged_readings
    WINDOW from_here_on AS (PARTITION BY water_body, station, matrix, analyte ORDER BY sample_date DESC)
)
SELECT water_body, station, matrix, analyte, min(sample_date) AS first_date, max(sample_date) AS last_date,
       count(*) AS n_readings, max(ratio) AS peak_ratio,
       first(sample_date ORDER BY ratio DESC, sample_date) AS peak_date,
       first(limit_id ORDER BY ratio DESC, sample_date) AS limit_id, cleared_date
FROM cleared
WHERE exceeds
GROUP BY water_body, station, matrix, analyte, cleared_date
