-- The stored facilities, each with its number of distinct sanction procedures.
SELECT *, (SELECT count(DISTINCT case_ref) FROM facility_events e
           WHERE e.facility_id = f.facility_id AND section_label = 'Procedimientos Sancionatorios' AND case_ref <> ''
          ) AS n_sanction_cases
FROM facilities f
