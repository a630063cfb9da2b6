-- uses: station_canonical_names, station_canonical_points
SELECT row_no, t.water_body, t.station, n.place_name, coalesce(name_flag, false) AS name_flag,
       CASE WHEN p.lat IS NOT NULL THEN p.lat WHEN in_bounds THEN t.lat END AS lat,
       CASE WHEN p.lat IS NOT NULL THEN p.lon WHEN in_bounds THEN t.lon END AS lon,
       CASE WHEN p.lat IS NOT NULL THEN 'station_canonical' WHEN in_bounds THEN 'row_reported_unverified'
            ELSE 'unresolved' END AS coord_source
FROM (SELECT *, lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66 AS in_bounds FROM readings_typed) t
LEFT JOIN station_canonical_names n ON n.station = t.station
LEFT JOIN station_canonical_points p ON p.water_body = t.water_body AND p.station = t.station
