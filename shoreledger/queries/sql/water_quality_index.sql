-- uses: judged_readings
SELECT water_body, matrix, year(sample_date)::INTEGER AS reading_year, count(*) AS n_readings,
       count(*) FILTER (exceeds) AS n_exceeding, count(DISTINCT analyte) AS n_analytes,
       count(DISTINCT analyte) FILTER (exceeds) AS n_failing, avg(if(exceeds, ratio - 1, 0)) AS mean_excess,
       100 - 100 * sqrt(((n_failing / n_analytes) ** 2 + (n_exceeding / n_readings) ** 2
                         + (mean_excess / (mean_excess + 1)) ** 2) / 3) AS quality_index
FROM judged_readings
GROUP BY water_body, matrix, reading_year
