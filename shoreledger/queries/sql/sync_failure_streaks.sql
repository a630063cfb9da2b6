-- A streak's failures and the success that ends it have the same number of successes before them.
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, sync_source, min(started_at) AS began_at,
       count(*) FILTER (run_status = 'failed') AS n_failures,
       first(error_text ORDER BY started_at, run_id) AS first_error,
       min(started_at) FILTER (run_status = 'success') AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) // 1000000 AS outage_seconds
FROM (
    SELECT *, count(*) FILTER (run_status = 'success') OVER (
        PARTITION BY sync_source ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS successes_before
    FROM sync_runs
    WHERE sync_source IS NOT NULL AND started_at IS NOT NULL AND run_status IN ('success', 'failed')
)
GROUP BY sync_source, successes_before
HAVING n_failures > 0
