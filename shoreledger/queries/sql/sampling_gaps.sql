SELECT *, (coalesce(gap_to, (SELECT max(sample_date) FROM published_readings)) - gap_from)::INTEGER AS gap_days
FROM (
    SELECT *, lead(gap_from) OVER (PARTITION BY water_body, station ORDER BY gap_from) AS gap_to
    FROM (SELECT DISTINCT water_body, station, sample_date AS gap_from FROM published_readings)
)
WHERE gap_days > 366
