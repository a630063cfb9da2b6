-- uses: tidied_reports
SELECT cell_y, cell_x, date_trunc('month', utc_time)::DATE AS month_start, report_kind, count(*) AS n_reports,
       count(*) FILTER (told_authority) AS n_told, count(DISTINCT utc_time::DATE) AS n_days
FROM tidied_reports
WHERE is_placed AND utc_time IS NOT NULL
GROUP BY ALL
