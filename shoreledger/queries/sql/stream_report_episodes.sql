-- uses: tidied_reports
SELECT cell_y, cell_x, min(happened_at) AS began_at, max(happened_at) AS ended_at, count(*) AS n_reports,
       count(*) FILTER (told_authority) AS n_told
FROM (
    SELECT *,
           count(*) FILTER (pause > 6 * 3600000000) OVER (PARTITION BY cell_y, cell_x ORDER BY happened_at) AS episode
    FROM (
        SELECT *, epoch_us(happened_at)
                  - lag(epoch_us(happened_at)) OVER (PARTITION BY cell_y, cell_x ORDER BY happened_at) AS pause
        FROM tidied_reports
        WHERE is_placed AND happened_at IS NOT NULL
    )
)
GROUP BY cell_y, cell_x, episode
HAVING count(*) >= 3
