-- uses: coordinate_issues, unit_conflict_rows, unkeyed_readings
SELECT count(*) AS rows_in,
       count(*) - count(measured) AS bad_values,
       count(*) - count(sample_date) AS bad_dates,
       count(DISTINCT water_body) AS n_bodies,
       (SELECT count(*) FROM station_canonical_names) AS n_stations,
       (SELECT count(*) FROM station_canonical_names WHERE name_flag) AS variant_stations,
       (SELECT count(*) FROM station_canonical_names WHERE place_name IS NULL) AS nameless_stations,
       (SELECT count(*) FROM readings_located WHERE coord_source = 'unresolved') AS unresolved_rows,
       (SELECT count(DISTINCT station) FROM readings_located WHERE coord_source = 'unresolved') AS unresolved_stations,
       (SELECT count(lat) FROM coordinate_issues) AS outlier_stations,
       (SELECT count(*) FROM collapsed_samples) AS rows_out,
       (SELECT count(*) FROM collapsed_samples WHERE n_source_rows > 1) AS collapsed_groups,
       (SELECT count(*) FROM unit_conflict_rows) AS conflict_rows,
       (SELECT count(*) FROM unkeyed_readings) AS unkeyed_rows
FROM readings_typed
