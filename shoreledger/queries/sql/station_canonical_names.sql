-- uses: station_name_counts
SELECT station, first(place_name ORDER BY place_name IS NULL, n DESC, first_row) AS place_name,
       count(place_name) AS n_names, count(place_name) > 1 AS name_flag, sum(n)::BIGINT AS n_rows
FROM station_name_counts
GROUP BY station
