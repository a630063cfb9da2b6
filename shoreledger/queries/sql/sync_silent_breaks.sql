SELECT run_id, sync_source, started_at, rows_written, (median(rows_written) OVER five_before)::INTEGER AS usual_rows,
       if(rows_written = 0, 'empty', 'shrunk') AS symptom
FROM sync_runs
WHERE run_status = 'success' AND sync_source IS NOT NULL AND started_at IS NOT NULL AND rows_written IS NOT NULL
WINDOW five_before AS (PARTITION BY sync_source ORDER BY started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER five_before = 5 AND rows_written < usual_rows / 2
