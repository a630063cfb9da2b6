-- uses: event_contents
SELECT event_id, date_text, coalesce(event_date, parsed) AS event_date,
       CASE WHEN e.event_date IS NOT NULL THEN 'stored' WHEN date_text IS NULL OR date_text = '' THEN 'absent'
            WHEN parsed IS NOT NULL THEN 'parsed' ELSE 'unparsed' END AS date_state
FROM (
    SELECT *, if(json_exists(raw_object, '/Fecha Inicio'), '/Fecha Inicio', '/Fecha de Inicio') AS field,
           if(json_type(raw_object, field) = 'VARCHAR', raw_object ->> field, NULL) AS date_text,
           CASE WHEN regexp_full_match(date_text, '\d\d?-\d\d?-\d{4}') AND right(date_text, 4) BETWEEN '1678' AND '2261'
                THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS parsed
    FROM event_contents
) e
