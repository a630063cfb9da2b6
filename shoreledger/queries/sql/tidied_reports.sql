-- The citizen reports with their kind, their time in UTC, and their map cell if their point is believable.
SELECT *, lower(trim(report_type, ' ')) AS tidied_type,
       if(tidied_type IN ('smell', 'fishkill', 'color', 'oil', 'smoke', 'health', 'other'), tidied_type, 'unknown')
           AS report_kind,
       make_timestamp(epoch_us(coalesce(happened_at, created_at))) AS utc_time,
       isfinite(lat + lon) AND lat BETWEEN -56 AND -17 AND lon BETWEEN -76 AND -66 AS is_placed,
       if(is_placed, floor(lat * 16), NULL)::INTEGER AS cell_y, if(is_placed, floor(lon * 16), NULL)::INTEGER AS cell_x
FROM community_reports
