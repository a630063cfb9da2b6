-- uses: station_point_votes
SELECT water_body, station, lat, lon, (sum(n) OVER (PARTITION BY water_body, station))::BIGINT AS n_valid_readings
FROM station_point_votes
QUALIFY row_number() OVER (PARTITION BY water_body, station ORDER BY n DESC, lat, lon) = 1
