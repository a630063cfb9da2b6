-- uses: publish_rows
SELECT (place + 499) // 500 AS batch_no, count(*)::INTEGER AS n_rows, count(measured)::INTEGER AS n_measured,
       sum(n_source_rows)::BIGINT AS n_source_rows, arg_min(key_text, place) AS first_key,
       arg_max(key_text, place) AS last_key
FROM (
    SELECT *, concat_ws('|', water_body, matrix, station, analyte, sample_date) AS key_text,
           row_number() OVER (ORDER BY water_body, matrix, station, analyte, sample_date) AS place
    FROM publish_rows
)
GROUP BY batch_no
