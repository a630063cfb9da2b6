-- uses: keyed_readings
SELECT row_no, t.water_body, t.matrix, t.station, t.analyte, sample_date, date_text, measured,
       [name FOR name IN [
           if(t.water_body IS NULL, 'water_body', NULL), if(t.matrix IS NULL, 'matrix', NULL),
           if(t.station IS NULL, 'station', NULL), if(t.analyte IS NULL, 'analyte', NULL),
           if(sample_date IS NULL, 'sample_date', NULL)
       ] IF name IS NOT NULL] AS lacking
FROM readings_typed t JOIN raw_readings USING (row_no)
WHERE row_no NOT IN (SELECT row_no FROM keyed_readings)
