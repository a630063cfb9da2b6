-- uses: event_contents
SELECT min(event_id) AS event_id, facility_id, section_label, case_ref, case_status, max(event_date) AS event_date,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS n_copies
FROM event_contents
GROUP BY facility_id, section_label, case_ref, case_status, pairs, if(pairs IS NULL, raw_json, NULL)
