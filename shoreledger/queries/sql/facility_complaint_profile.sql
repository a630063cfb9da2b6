-- uses: tidied_reports, facility_sanction_counts
WITH placed AS (
    SELECT * FROM facility_sanction_counts
    WHERE isfinite(lat + lon) AND lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66
), nearest AS (
    SELECT report_id, report_kind, happened_at, facility_id,
           2 * 6371 * asin(sqrt(sin(radians(f.lat - r.lat) / 2) ** 2
               + cos(radians(r.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - r.lon) / 2) ** 2)) AS distance_km
    FROM tidied_reports r JOIN placed f ON f.lat BETWEEN r.lat - 0.05 AND r.lat + 0.05
    WHERE is_placed AND distance_km <= 5
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY distance_km, facility_id) = 1
)
SELECT facility_id, count(report_id) AS n_reports, count(*) FILTER (report_kind = 'health') AS n_health,
       max(happened_at) AS last_report_at, n_sanction_cases
FROM placed LEFT JOIN nearest USING (facility_id)
GROUP BY ALL
