-- uses: readings_typed, readings_without_markers
SELECT laboratory, analyte, count(*) AS n_results, count(cause) AS n_failed,
       count(*) FILTER (cause = 'missing') AS n_missing, count(*) FILTER (cause = 'groups') AS n_digit_groups,
       count(*) FILTER (cause = '<') AS n_below_limit, count(*) FILTER (cause = '>') AS n_above_limit,
       count(*) FILTER (cause = 'other') AS n_other, count(cause) / count(*) AS failed_share
FROM (
    SELECT t.laboratory, t.analyte,
           CASE WHEN measured IS NOT NULL THEN NULL WHEN value_text IS NULL THEN 'missing'
                WHEN regexp_full_match(value_text, '-?\d{1,3}(\.\d{3})+(,\d+)?') THEN 'groups'
                WHEN left(value_text, 1) IN ('<', '>') THEN left(value_text, 1) ELSE 'other' END AS cause
    FROM readings_typed t JOIN readings_without_markers USING (row_no)
)
GROUP BY laboratory, analyte
HAVING count(cause) > 0
