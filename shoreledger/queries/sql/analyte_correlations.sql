-- uses: usable_readings
SELECT water_body, matrix, a.analyte AS analyte_a, a.unit AS unit_a, b.analyte AS analyte_b, b.unit AS unit_b,
       count(*) AS n_pairs,
       CASE WHEN min(a.measured) < max(a.measured) AND min(b.measured) < max(b.measured)
            THEN corr(a.measured, b.measured) END AS correlation
FROM usable_readings a JOIN usable_readings b USING (water_body, matrix, station, sample_date)
WHERE a.analyte < b.analyte
GROUP BY water_body, matrix, analyte_a, unit_a, analyte_b, unit_b
HAVING n_pairs >= 10
