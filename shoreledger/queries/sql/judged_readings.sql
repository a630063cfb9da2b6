-- uses: usable_readings
-- The readings that some limit applies to, each with the strictest such limit.
SELECT r.*, limit_id, measured / limit_value AS ratio, measured > limit_value AS exceeds
FROM usable_readings r JOIN quality_limits l USING (matrix, analyte, unit)
WHERE (l.water_body IS NULL OR l.water_body = r.water_body) AND isfinite(limit_value) AND limit_value > 0
  AND (valid_from IS NULL OR valid_from <= sample_date) AND (valid_to IS NULL OR sample_date <= valid_to)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY limit_value, limit_id) = 1
