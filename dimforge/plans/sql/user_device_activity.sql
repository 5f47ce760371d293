-- Per (user, device, day): hits and sorted distinct hosts (readable times, any year).
WITH hits AS (
    SELECT * FROM (
        SELECT *, try_cast(regexp_replace(event_time, 'Z$', '') AS TIMESTAMP) AS ts
        FROM web_events
        WHERE regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z)$')
    ) WHERE ts IS NOT NULL
),
jan AS (
    SELECT *, CAST(ts AS DATE) AS d FROM hits
    WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2023-02-01'
)
SELECT user_id, device_id, CAST(ts AS DATE) AS ds, count(*) AS event_counts,
       coalesce(list(DISTINCT host ORDER BY host) FILTER (WHERE host IS NOT NULL), []) AS host_array
FROM hits WHERE user_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY ALL
