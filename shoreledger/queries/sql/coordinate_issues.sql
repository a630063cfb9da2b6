-- uses: readings_located
SELECT *, 'outlier_vs_water_body_median' AS issue_type
FROM station_canonical_points
WINDOW body AS (PARTITION BY water_body)
QUALIFY abs(lat - median(lat) OVER body) > 0.3 OR abs(lon - median(lon) OVER body) > 0.3
UNION ALL
SELECT DISTINCT water_body, station, NULL, NULL, NULL, 'no_valid_coordinate_anywhere'
FROM readings_located
WHERE coord_source = 'unresolved'
