-- The typed lab results that belong to a sample.
-- uses: readings_typed
SELECT * FROM readings_typed
WHERE water_body IS NOT NULL AND matrix IS NOT NULL AND station IS NOT NULL AND analyte IS NOT NULL
  AND sample_date IS NOT NULL
