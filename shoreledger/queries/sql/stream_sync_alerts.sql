SELECT run_id, sync_source, if(run_status = 'failed', 'down', 'recovered') AS alert,
       count(*) FILTER (run_status = 'failed')
           OVER (PARTITION BY sync_source, successes_before ORDER BY run_id) AS n_failures,
       finished_at, error_text
FROM (
    SELECT *, count(*) FILTER (run_status = 'success') OVER (
        PARTITION BY sync_source ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS successes_before
    FROM sync_runs
    WHERE sync_source IS NOT NULL AND run_status IN ('success', 'failed')
)
QUALIFY if(run_status = 'failed', n_failures = 1, n_failures > 0)
