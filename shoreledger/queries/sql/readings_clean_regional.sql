-- Only names draw on other water bodies, so only they differ from the national rows of the region.
-- uses: readings_clean_national
WITH regional_names AS (
    SELECT station, first(place_name ORDER BY n DESC, first_row) AS place_name, count(*) > 1 AS name_flag
    FROM (
        SELECT station, place_name, count(*) AS n, min(row_no) AS first_row
        FROM readings_typed
        WHERE regexp_matches(lower(water_body), 'brumalde|dolc[oó]n|valmer[ií]a|playa urdel|mirqu[eé]n')
          AND place_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY station
)
SELECT c.* REPLACE (n.place_name AS place_name, coalesce(n.name_flag, false) AS name_flag)
FROM readings_clean_national c LEFT JOIN regional_names n ON n.station = c.station
WHERE regexp_matches(lower(water_body), 'brumalde|dolc[oó]n|valmer[ií]a|playa urdel|mirqu[eé]n')
