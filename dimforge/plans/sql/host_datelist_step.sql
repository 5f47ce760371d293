-- Host activity date lists as of 2023-01-31, counting logged-in hits only.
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
SELECT host, list(DISTINCT d ORDER BY d DESC) AS host_activity_datelist, DATE '2023-01-31' AS snapshot_date
FROM jan WHERE user_id IS NOT NULL AND host IS NOT NULL
GROUP BY host
