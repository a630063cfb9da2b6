-- uses: event_contents
SELECT *, n_values / sum(n_values) OVER (PARTITION BY section_label, field_name) AS fraction
FROM (
    SELECT section_label, pair[1] AS field_name,
           regexp_replace(regexp_replace(pair[2] ->> '$', '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
           count(*) AS n_values, min(pair[2] ->> '$') AS example
    FROM (SELECT section_label, unnest(pairs) AS pair FROM event_contents WHERE section_label IS NOT NULL)
    WHERE (pair[1] LIKE 'Fecha%' OR pair[1] LIKE 'Año%') AND pair[2] LIKE '"%'
    GROUP BY ALL
)
