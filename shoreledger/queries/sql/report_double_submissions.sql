WITH spaced AS (
    SELECT *, happened_at IS NULL
              AND epoch_us(created_at) - lag(epoch_us(created_at)) OVER alike > 3600000000 AS is_anew
    FROM community_reports
    WINDOW alike AS (PARTITION BY happened_at, report_type, notes, reporter_name, lat, lon ORDER BY created_at)
), sittings AS (
    SELECT *, if(happened_at IS NULL AND created_at IS NULL, -1, count(*) FILTER (is_anew) OVER alike) AS sitting
    FROM spaced
    WINDOW alike AS (PARTITION BY happened_at, report_type, notes, reporter_name, lat, lon ORDER BY created_at)
)
SELECT report_id, created_at, first_value(report_id) OVER in_turn AS original_id,
       first_value(created_at) OVER in_turn AS original_created_at, count(*) OVER copies AS n_copies
FROM sittings
WINDOW copies AS (PARTITION BY happened_at, report_type, notes, reporter_name, lat, lon, sitting),
       in_turn AS (copies ORDER BY created_at NULLS LAST, report_id)
QUALIFY report_id <> original_id
