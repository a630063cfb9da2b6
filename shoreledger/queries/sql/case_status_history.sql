-- uses: case_sightings
WITH moments AS (
    SELECT * FROM case_sightings
    QUALIFY event_id = max(event_id) OVER (PARTITION BY facility_id, section_label, case_ref, scraped_at)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY facility_id, section_label, case_ref ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY facility_id, section_label, case_ref, case_status ORDER BY scraped_at)
            AS island
    FROM moments
), periods AS (
    SELECT facility_id, section_label, case_ref, case_status, island, min(scraped_at) AS valid_from,
           max(scraped_at) AS last_seen, count(*) AS n_sightings
    FROM islands
    GROUP BY ALL
)
SELECT facility_id, section_label, case_ref, (row_number() OVER in_time)::INTEGER AS version_no,
       case_status, valid_from,
       last_seen, lead(valid_from) OVER in_time AS valid_to, n_sightings
FROM periods
WINDOW in_time AS (PARTITION BY facility_id, section_label, case_ref ORDER BY valid_from)
