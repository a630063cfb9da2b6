-- The published readings with a finite value in one known unit.
SELECT * FROM published_readings WHERE isfinite(measured) AND unit <> 'CONFLICT'
