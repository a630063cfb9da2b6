-- uses: readings_typed, station_canonical_points
WITH bodies AS (
    SELECT water_body, coalesce(list(DISTINCT station) FILTER (station IS NOT NULL), []) AS codes,
           trim(regexp_replace(strip_accents(lower(water_body)), '[\s\v]+', ' ', 'g'), ' ') AS folded
    FROM readings_typed
    WHERE water_body IS NOT NULL
    GROUP BY water_body
), centred AS (
    SELECT * FROM bodies
    LEFT JOIN (SELECT water_body, median(lat) AS lat, median(lon) AS lon FROM station_canonical_points GROUP BY ALL)
    USING (water_body)
)
SELECT a.water_body AS body_a, b.water_body AS body_b, a.folded = b.folded AS same_name, len(a.codes) AS stations_a,
       len(b.codes) AS stations_b, len(list_intersect(a.codes, b.codes)) AS shared_stations,
       CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN 'unlocated'
            WHEN abs(a.lat - b.lat) > 0.3 OR abs(a.lon - b.lon) > 0.3 THEN 'apart' ELSE 'same_place' END AS verdict
FROM centred a JOIN centred b ON a.water_body < b.water_body
WHERE same_name OR shared_stations > 0
