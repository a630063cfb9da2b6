-- uses: tidied_reports
SELECT to_timestamp(epoch(date_trunc('hour', utc_time))) AS hour_start, report_kind, count(*) AS n_reports,
       count(*) FILTER (told_authority) AS n_told,
       count(*) FILTER (epoch_us(created_at) - epoch_us(happened_at) > 24 * 3600000000) AS n_late
FROM tidied_reports
WHERE happened_at IS NOT NULL
GROUP BY ALL
