-- Per known device: the distinct users seen on it.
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
),
p AS (SELECT DISTINCT user_id, device_id FROM hits WHERE user_id IS NOT NULL AND device_id IS NOT NULL)
SELECT p.device_id, d.device_type, list(p.user_id ORDER BY p.user_id) AS users
FROM p JOIN devices d ON p.device_id = d.device_id GROUP BY p.device_id, d.device_type
