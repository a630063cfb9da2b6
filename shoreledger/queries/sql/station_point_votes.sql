-- uses: readings_typed
-- How many readings of a station give each valid point.
SELECT water_body, station, round_even(lat, 6) AS lat, round_even(lon, 6) AS lon, count(*) AS n
FROM readings_typed t
WHERE water_body IS NOT NULL AND station IS NOT NULL AND t.lat BETWEEN -56 AND -17 AND t.lon BETWEEN -76 AND -66
GROUP BY ALL
