-- uses: incoming_readings
SELECT water_body, station, analyte, sample_date,
       CASE WHEN s.matrix IS NULL THEN 'new' WHEN i.matrix IS NULL THEN 'withdrawn' ELSE 'revised' END AS outcome,
       [name FOR name IN [
           if(s.matrix = i.matrix, NULL, 'matrix'),
           if(s.measured IS NOT DISTINCT FROM i.measured OR isfinite(s.measured)
              AND abs(s.measured - i.measured) <= 1e-9 * greatest(abs(s.measured), abs(i.measured)), NULL, 'measured'),
           if(s.unit IS NOT DISTINCT FROM i.unit, NULL, 'unit'),
           if(s.lat IS NOT DISTINCT FROM i.lat OR isfinite(s.lat)
              AND abs(s.lat - i.lat) <= 1e-9 * greatest(abs(s.lat), abs(i.lat)), NULL, 'lat'),
           if(s.lon IS NOT DISTINCT FROM i.lon OR isfinite(s.lon)
              AND abs(s.lon - i.lon) <= 1e-9 * greatest(abs(s.lon), abs(i.lon)), NULL, 'lon'),
           if(s.coord_source IS NOT DISTINCT FROM i.coord_source, NULL, 'coord_source'),
           if(s.sample_year IS NOT DISTINCT FROM i.sample_year, NULL, 'sample_year'),
           if(s.semester IS NOT DISTINCT FROM i.semester, NULL, 'semester'),
           if(s.laboratory IS NOT DISTINCT FROM i.laboratory, NULL, 'laboratory'),
           if(s.n_source_rows IS NOT DISTINCT FROM i.n_source_rows, NULL, 'n_source_rows')
       ] IF name IS NOT NULL AND s.matrix IS NOT NULL AND i.matrix IS NOT NULL] AS changed_columns,
       s.measured AS old_measured, i.measured AS new_measured
FROM (
    SELECT * FROM published_readings
    WHERE upper(water_body) IN ('BRUMALDE', 'MIRQUEN', 'MIRQUÉN', 'SALTRAVA', 'VELDORA')
) s FULL JOIN incoming_readings i USING (water_body, station, analyte, sample_date)
WHERE outcome <> 'revised' OR len(changed_columns) > 0
