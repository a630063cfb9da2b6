-- uses: station_canonical_points
WITH RECURSIVE checks AS (
    SELECT water_body, station, lat, lon, 0 AS repetition, NULL::DOUBLE AS median_lat, NULL::DOUBLE AS median_lon,
           false AS is_outlier, true AS goes_on
    FROM station_canonical_points
    UNION ALL
    SELECT *, bool_or(is_outlier) OVER (PARTITION BY water_body)
    FROM (
        SELECT *, abs(lat - middle_lat) > 0.3 OR abs(lon - middle_lon) > 0.3 AS is_outlier
        FROM (
            SELECT water_body, station, lat, lon, repetition + 1, median(lat) OVER body AS middle_lat,
                   median(lon) OVER body AS middle_lon
            FROM checks
            WHERE goes_on AND NOT is_outlier
            WINDOW body AS (PARTITION BY water_body)
        )
    )
)
SELECT water_body, station, if(is_outlier, repetition, NULL) AS removed_round, median_lat, median_lon
FROM checks
WHERE is_outlier OR NOT goes_on
