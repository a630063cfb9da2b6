-- How often each station bears each name, or none, and where it first does.
-- uses: readings_typed
SELECT station, place_name, count(*) AS n, min(row_no) AS first_row
FROM readings_typed
WHERE station IS NOT NULL
GROUP BY ALL
