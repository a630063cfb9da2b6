-- uses: station_name_counts
SELECT station, count(*) AS n_variants,
       string_agg(place_name || ' (' || n || ')', '; ' ORDER BY n DESC, first_row) AS names_and_counts
FROM station_name_counts
WHERE place_name IS NOT NULL
GROUP BY station
HAVING count(*) > 1
