-- uses: stream_case_status
SELECT facility_id, owner_name, commune,
       count(*) FILTER (section_label = 'Procedimientos Sancionatorios') AS n_sanction_cases,
       count(*) FILTER (section_label = 'Fiscalizaciones') AS n_inspections,
       count(*) FILTER (section_label = 'Medidas Provisionales') AS n_measures,
       count(*) FILTER (is_open) AS n_open,
       count(*) FILTER (is_open AND section_label = 'Procedimientos Sancionatorios') AS n_open_sanctions,
       max(last_seen) AS last_seen
FROM facilities
LEFT JOIN (SELECT *, lower(case_status) IS DISTINCT FROM 'cerrado' AS is_open FROM stream_case_status)
    USING (facility_id)
GROUP BY ALL
