-- uses: report_nearest_station, usable_readings
SELECT report_id, matrix, analyte, unit, station, report_date,
       max(sample_date) FILTER (sample_date <= report_date) AS before_date,
       arg_max(measured, sample_date) FILTER (sample_date <= report_date) AS before_measured,
       min(sample_date) FILTER (sample_date > report_date) AS after_date,
       arg_min(measured, sample_date) FILTER (sample_date > report_date) AS after_measured
FROM (SELECT report_id, utc_time::DATE AS report_date FROM tidied_reports WHERE happened_at IS NOT NULL)
JOIN report_nearest_station USING (report_id)
JOIN usable_readings USING (water_body, station)
WHERE abs(sample_date - report_date) <= 365
GROUP BY report_id, matrix, analyte, unit, station, report_date
