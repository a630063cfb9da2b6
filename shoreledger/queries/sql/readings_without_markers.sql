-- The raw readings with empty text and missing markers made null.
SELECT row_no,
       CASE WHEN COLUMNS(* EXCLUDE row_no) NOT IN (
           '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN COLUMNS(* EXCLUDE row_no) END
FROM raw_readings
