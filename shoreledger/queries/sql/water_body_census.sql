-- uses: readings_typed
SELECT water_body, row_number() OVER (ORDER BY water_body) AS name_rank, count(*) AS n_rows,
       count(DISTINCT station) AS n_stations, min(sample_date) AS first_date, max(sample_date) AS last_date,
       regexp_matches(lower(water_body), 'brumalde|dolc[oó]n|valmer[ií]a|playa urdel|mirqu[eé]n') AS in_region,
       upper(water_body) IN ('BRUMALDE', 'MIRQUEN', 'MIRQUÉN', 'SALTRAVA', 'VELDORA') AS is_published,
       regexp_matches(lower(water_body), 'saltrava|mirqu') AS is_watched
FROM readings_typed
WHERE water_body IS NOT NULL
GROUP BY water_body
