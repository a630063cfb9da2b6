-- uses: keyed_readings
SELECT water_body, station, analyte, sample_date, list_sort(list(DISTINCT matrix)) AS matrices, max(matrix) AS winner,
       count(*) AS n_source_rows,
       upper(water_body) IN ('BRUMALDE', 'MIRQUEN', 'MIRQUÉN', 'SALTRAVA', 'VELDORA') AS is_published
FROM keyed_readings
GROUP BY water_body, station, analyte, sample_date
HAVING count(DISTINCT matrix) > 1
