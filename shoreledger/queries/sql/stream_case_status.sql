-- uses: case_sightings
SELECT facility_id, section_label, case_ref, case_status, event_id, min(scraped_at) OVER one_case AS first_seen,
       scraped_at AS last_seen, count(*) OVER one_case AS n_sightings
FROM case_sightings
WINDOW one_case AS (PARTITION BY facility_id, section_label, case_ref)
QUALIFY row_number() OVER (one_case ORDER BY scraped_at DESC, event_id DESC) = 1
