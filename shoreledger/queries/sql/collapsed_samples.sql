-- One row per sample, with what its replicates amount to.
-- uses: keyed_readings
SELECT water_body, matrix, station, analyte, sample_date, avg(measured) AS mean_value, count(*) AS n_source_rows,
       count(DISTINCT [unit]) AS n_units, if(n_units > 1, 'CONFLICT', min(unit)) AS common_unit,
       if(count(*) = 1, 0, max(measured) - min(measured)) AS value_range, min(row_no) AS first_row_no,
       max(row_no) AS last_row_no
FROM keyed_readings
GROUP BY water_body, matrix, station, analyte, sample_date
