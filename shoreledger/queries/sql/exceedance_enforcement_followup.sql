-- uses: reading_limit_exceedances, event_date_backfill
WITH stations AS (
    SELECT water_body, station, lat, lon FROM published_readings
    WHERE isfinite(lat + lon) AND lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66
    QUALIFY row_number() OVER (PARTITION BY water_body, station ORDER BY sample_date DESC, reading_id DESC) = 1
), nearest AS (
    SELECT water_body, station, facility_id,
           2 * 6371 * asin(sqrt(sin(radians(s.lat - f.lat) / 2) ** 2
               + cos(radians(f.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - f.lon) / 2) ** 2)) AS distance_km
    FROM stations s JOIN facilities f ON f.lat BETWEEN s.lat - 0.1 AND s.lat + 0.1
    WHERE isfinite(f.lat + f.lon) AND f.lat BETWEEN -56 AND -17 AND f.lon BETWEEN -76 AND -66 AND distance_km <= 5
    QUALIFY row_number() OVER (PARTITION BY water_body, station ORDER BY distance_km, facility_id) = 1
), cases AS (
    SELECT facility_id AS case_facility, case_ref AS reference, min(b.event_date) AS began
    FROM facility_events JOIN event_date_backfill b USING (event_id)
    WHERE section_label IN ('Procedimientos Sancionatorios', 'Medidas Provisionales') AND case_ref <> ''
    GROUP BY facility_id, section_label, case_ref
)
SELECT water_body, station, matrix, analyte, first_date, last_date, facility_id, distance_km, count(began) AS n_cases,
       first(reference ORDER BY began, reference) AS case_ref, min(began) AS case_start,
       CASE WHEN lat IS NULL THEN 'unlocated' WHEN facility_id IS NULL THEN 'no_facility'
            WHEN n_cases = 0 THEN 'no_case' ELSE 'case_followed' END AS outcome
FROM reading_limit_exceedances
LEFT JOIN stations USING (water_body, station)
LEFT JOIN nearest USING (water_body, station)
LEFT JOIN cases ON case_facility = facility_id AND began BETWEEN first_date AND last_date + 365
GROUP BY water_body, station, matrix, analyte, first_date, last_date, facility_id, distance_km, lat
