-- The stored events that name a case and say when it was seen.
SELECT * FROM facility_events
WHERE facility_id IS NOT NULL AND section_label IS NOT NULL AND scraped_at IS NOT NULL AND case_ref <> ''
