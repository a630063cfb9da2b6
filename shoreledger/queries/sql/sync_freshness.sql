WITH finished AS (
    SELECT *, max(finished_at) FILTER (run_status = 'success') OVER (PARTITION BY sync_source) AS last_success_at,
           run_status = 'failed' AND coalesce(finished_at > last_success_at, true) AS is_unanswered
    FROM sync_runs
    WHERE sync_source IS NOT NULL AND finished_at IS NOT NULL
)
SELECT sync_source, count(*) AS n_runs, last_success_at,
       last(rows_written ORDER BY finished_at, run_id) FILTER (run_status = 'success') AS last_rows_written,
       count(*) FILTER (is_unanswered) AS failures_since,
       last(error_text ORDER BY finished_at, run_id) FILTER (is_unanswered) AS last_error,
       coalesce(epoch_us(TIMESTAMP '2026-07-01') - epoch_us(last_success_at)
                > if(sync_source LIKE 'readings%', 32, 8) * 86400000000, true) AS is_stale
FROM finished
GROUP BY sync_source, last_success_at
