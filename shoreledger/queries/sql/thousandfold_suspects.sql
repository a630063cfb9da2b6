-- uses: readings_typed
SELECT row_no, t.station, t.analyte, value_text, measured, series_median, measured / series_median AS ratio,
       if(ratio > 316, 'high', 'low') AS direction, regexp_full_match(value_text, '\d{1,3}\.\d{3}') AS looks_grouped
FROM (
    SELECT *, median(measured) OVER series AS series_median, count(*) OVER series AS n
    FROM readings_typed
    WHERE measured > 0 AND water_body IS NOT NULL AND matrix IS NOT NULL AND station IS NOT NULL
      AND analyte IS NOT NULL AND unit IS NOT NULL
    WINDOW series AS (PARTITION BY water_body, matrix, station, analyte, unit)
) t JOIN raw_readings USING (row_no)
WHERE n >= 5 AND (ratio > 316 OR ratio < 1 / 316)
