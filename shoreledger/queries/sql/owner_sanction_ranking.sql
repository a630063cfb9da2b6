-- uses: facility_sanction_counts
SELECT commune, owner_name, (rank() OVER (PARTITION BY commune ORDER BY n_cases DESC))::INTEGER AS owner_rank,
       n_facilities, n_sanctioned, n_cases, n_cases / sum(n_cases) OVER (PARTITION BY commune) AS fraction
FROM (
    SELECT commune, owner_name, count(*) AS n_facilities, count(*) FILTER (n_sanction_cases > 0) AS n_sanctioned,
           sum(n_sanction_cases)::BIGINT AS n_cases
    FROM facility_sanction_counts
    WHERE commune <> '' AND owner_name <> ''
    GROUP BY ALL
)
WHERE n_cases > 0
QUALIFY owner_rank <= 5
