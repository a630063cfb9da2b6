-- Every lab result with its numbers and date parsed strictly.
-- uses: readings_without_markers
SELECT row_no, water_body, matrix, station, place_name, analyte,
       CASE WHEN regexp_full_match(date_text, '\d\d?-\d\d?-\d{4}') AND right(date_text, 4) BETWEEN '1678' AND '2261'
            THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS sample_date,
       numbers[1] AS measured, unit, numbers[2] AS lat, numbers[3] AS lon,
       CASE WHEN regexp_full_match(year_text, '\d{4}') THEN year_text::INTEGER END AS sample_year,
       semester, laboratory, criterion
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(bare AS DOUBLE))
             THEN TRY_CAST(bare AS DOUBLE) END
        FOR bare IN [
            regexp_replace(replace(written, ',', '.'), '^[\s\v]+|[\s\v]+$', '', 'g')
            FOR written IN [value_text, lat_text, lon_text]
        ]
    ] AS numbers
    FROM readings_without_markers
)
