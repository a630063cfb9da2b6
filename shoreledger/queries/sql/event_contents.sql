-- The stored events with their raw row if it is a JSON object, and its pairs in key order.
SELECT *, list_sort([[name, (raw_object -> ('/' || replace(replace(name, '~', '~0'), '/', '~1')))::VARCHAR]
                     FOR name IN json_keys(raw_object)]) AS pairs
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT' THEN raw_json END AS raw_object
    FROM facility_events
)
