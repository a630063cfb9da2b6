-- The rows to publish, one per key of the store.
-- uses: publish_rows
SELECT * FROM publish_rows
QUALIFY matrix = max(matrix) OVER (PARTITION BY water_body, station, analyte, sample_date)
