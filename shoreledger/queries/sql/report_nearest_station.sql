-- uses: tidied_reports
WITH stations AS (
    SELECT water_body, station, lat, lon FROM published_readings
    WHERE isfinite(lat + lon) AND lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66
    QUALIFY row_number() OVER (PARTITION BY water_body, station ORDER BY sample_date DESC, reading_id DESC) = 1
), nearest AS (
    SELECT report_id, water_body, station,
           2 * 6371 * asin(sqrt(sin(radians(s.lat - r.lat) / 2) ** 2
               + cos(radians(r.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - r.lon) / 2) ** 2)) AS distance_km
    FROM tidied_reports r JOIN stations s ON s.lat BETWEEN r.lat - 0.1 AND r.lat + 0.1
    WHERE is_placed AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY distance_km, water_body, station) = 1
)
SELECT report_id, water_body, station, distance_km
FROM tidied_reports LEFT JOIN nearest USING (report_id)
WHERE is_placed
