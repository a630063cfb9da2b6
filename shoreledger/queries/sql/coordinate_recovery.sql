-- uses: readings_typed
SELECT water_body, count(*) AS n_stations, count(*) FILTER (n_broken > 0) AS n_affected,
       count(*) FILTER (n_broken > 0 AND n_valid > 0) AS n_recovered,
       sum(if(n_valid > 0, n_broken, 0))::BIGINT AS rows_recovered,
       sum(if(n_valid = 0, n_broken, 0))::BIGINT AS rows_unresolved
FROM (
    SELECT water_body, count(*) FILTER (lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66) AS n_valid,
           count(*) - n_valid AS n_broken
    FROM readings_typed
    WHERE water_body IS NOT NULL AND station IS NOT NULL
    GROUP BY water_body, station
)
GROUP BY water_body
