WITH cells AS (
    SELECT 'published_readings' AS table_name, [water_body, station, analyte, sample_date] AS row_key,
           [*COLUMNS(*)] AS cells, NULL AS parent
    FROM (SELECT COLUMNS(*)::VARCHAR FROM published_readings)
    UNION ALL
    SELECT 'facilities', [facility_id], [*COLUMNS(*)], NULL FROM (SELECT COLUMNS(*)::VARCHAR FROM facilities)
    UNION ALL
    SELECT 'facility_events', [event_id], [*COLUMNS(*)], facility_id
    FROM (SELECT COLUMNS(*)::VARCHAR FROM facility_events)
    UNION ALL
    SELECT 'community_reports', [report_id], [*COLUMNS(*)], NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM community_reports)
    UNION ALL
    SELECT 'sync_runs', [run_id], [*COLUMNS(*)], NULL FROM (SELECT COLUMNS(*)::VARCHAR FROM sync_runs)
)
SELECT table_name, count(row_key) AS n_rows, count(DISTINCT row_key) AS n_keys,
       coalesce(sum(len(cells.cells) - list_count(cells.cells)), 0)::BIGINT AS n_null_cells,
       count(parent) FILTER (parent NOT IN (SELECT facility_id FROM facilities)) AS n_orphans,
       table_name <> 'sync_runs' AS is_public
FROM (VALUES ('published_readings'), ('facilities'), ('facility_events'), ('community_reports'), ('sync_runs'))
    AS t(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
