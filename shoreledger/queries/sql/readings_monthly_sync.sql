-- uses: incoming_readings
SELECT i.*, if(reading_id IS NULL, 'inserted', 'updated') AS outcome, reading_id AS prior_id,
       synced_at AS prior_synced_at
FROM incoming_readings i LEFT JOIN published_readings USING (water_body, station, analyte, sample_date)
UNION ALL
SELECT * EXCLUDE (reading_id, synced_at), 'kept', reading_id, synced_at
FROM published_readings ANTI JOIN incoming_readings USING (water_body, station, analyte, sample_date)
