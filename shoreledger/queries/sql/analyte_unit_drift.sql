-- uses: readings_typed
SELECT *, row_number() OVER (PARTITION BY matrix, analyte ORDER BY n_rows DESC, unit) = 1 AS is_usual
FROM (
    SELECT matrix, analyte, unit, count(*) AS n_rows, count(DISTINCT laboratory) AS n_labs,
           min(sample_date) AS first_date, max(sample_date) AS last_date, median(measured) AS median_measured
    FROM readings_typed
    WHERE matrix IS NOT NULL AND analyte IS NOT NULL AND unit IS NOT NULL
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY matrix, analyte) > 1
