-- uses: stream_case_status
SELECT facility_id, section_label, case_ref, case_status, lower(case_status) IS DISTINCT FROM 'cerrado' AS was_open,
       last_seen,
       if(epoch_us(last_scraped_at) - epoch_us(last_case_seen) > 86400000000, last_scraped_at, last_case_seen)
           AS facility_last_seen
FROM (SELECT *, max(last_seen) OVER (PARTITION BY facility_id) AS last_case_seen FROM stream_case_status)
LEFT JOIN facilities USING (facility_id)
WHERE last_seen < facility_last_seen
